from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, stored, write_documents


@pytest.fixture(scope="session")
def sample_dir(test_data) -> Path:
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> Path:
    """Write a corpus of the sample and edge-case documents and return its folder."""
    sample_rows = stored(sample_dir, "documents", "doc_id", "text", "source")
    rows = EDGE_CASE_ROWS + [
        (doc_id + 100, text, source) for doc_id, text, source in sample_rows
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), rows)
