"""Reference tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from forecourt.llm.pieces import default_tokenizer_file


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
