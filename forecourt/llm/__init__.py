"""Operators that turn a text corpus into language model training data. The rest of the library does not depend on them.

They read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
