"""Shared corpus and tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from nightrate.llm.queries import TOKENIZER_FILENAME
from nightrate.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    generate_text,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def mixed_corpus(small_data, tmp_path_factory):
    """The supplied documents, plus two copies of each edge-case text and one very long text."""
    extra_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 70_000)]
    extra_rows = [
        make_document(10_000 + i, text, None, None)
        for i, text in enumerate(extra_texts)
    ]
    corpus_dir = tmp_path_factory.mktemp("mixed")
    return write_corpus(
        corpus_dir, read_rows(small_data) + extra_rows, read_rows(small_data, "labels")
    )


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that returns a full text's token IDs from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILENAME)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
