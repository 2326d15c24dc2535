"""Train/test splitting of ads and reporting of model scores on the test set."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from forecourt.sources.tables import TableStore

log = logging.getLogger(__name__)


def assign_split(has_label_sql: str, unlabelled_split: str) -> Column:
    """Assign ``test`` to 3/16 of labelled ads, ``train`` to the rest, and ``unlabelled_split`` to unlabelled ads.

    The split is based on a hash of the link, so an ad's assignment is stable as the tables grow.
    """
    return expr(
        f"if({has_label_sql}, if(md5(link) < '3', 'test', 'train'), '{unlabelled_split}')"
    )


def report_scores(store: TableStore, model_name: str, scores_df: DataFrame) -> dict:
    """Log a single-row DataFrame of scores and save it to the store as the note ``<model_name>_scores``."""
    scores = scores_df.first().asDict()
    store.set_note(f"{model_name}_scores", scores)
    log.info("%s on test ads: %s", model_name, scores)
    return scores
