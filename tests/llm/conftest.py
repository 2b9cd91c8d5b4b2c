"""Data directory fixtures for the edge-case and empty corpora."""

import pytest

from tests.llm.support import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        (1, 1, 0),
        (4, None, None),
        (None, 1, 1),
        (6, 1, 0),
        (6, 1, 0),
        (8, 1, 0),
        (10, 0, 1),
        (99, 7, 7),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
