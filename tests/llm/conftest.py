from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from kerbside.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that computes reference token ids by encoding the full text directly with the tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
