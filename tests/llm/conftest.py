"""Shared tokenizer and configuration fixtures."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from fleetgauge.llm.queries import load_default_vocabulary
from fleetgauge.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """The word BPE tokenizer in ``$TOKENIZER_DIR``."""
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """A function that encodes a whole text with the reference tokenizer and appends the EOS ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    """Run a test with default settings, then with hot keys split and broadcasts disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("at_scale")
