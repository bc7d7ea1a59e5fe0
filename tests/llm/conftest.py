import pytest

from tests.llm.corpus import make_edge_case_documents, read_rows, write_tables


@pytest.fixture(scope="session")
def documents(small_sample) -> list[tuple]:
    """Return (doc_id, text) pairs for the edge-case and sample documents."""
    return make_edge_case_documents() + [
        (doc_id + 1000, text)
        for doc_id, text, _ in read_rows(small_sample, "documents")
    ]


@pytest.fixture(scope="session")
def corpus(documents, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("corpus"), documents=documents)
