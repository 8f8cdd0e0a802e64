"""Sample and edge-case document fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support.tables import get_test_data_dir, read_rows


@pytest.fixture(scope="session")
def documents():
    """Return the documents from the smallest test dataset, followed by edge cases."""
    sample_docs = read_rows(get_test_data_dir("sf0.001"), "documents")
    edge_case_docs = [
        {"doc_id": 10_000 + n, "text": text, "lang": ("en", None)[n % 2]}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return sample_docs + edge_case_docs


@pytest.fixture(scope="session")
def texts(documents):
    return {row["doc_id"]: row["text"] or "" for row in documents}


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, documents):
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=documents)
