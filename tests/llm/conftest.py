import os
from pathlib import Path

import pytest

from tests.llm.corpus import edge_case_documents, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    passage = prose("passage", 70).split()
    items = [
        (1, " ".join(passage[:25]).upper()),
        (2, ", ".join(passage[15:40])),
        (2, ", ".join(passage[15:40])),
        (10, " ".join(passage[20:30])),
        (11, "One"),
        (12, "ab ab"),
        (13, "école"),
        (14, "École ΣΟΦΟΣ İ K"),
        (15, None),
        (16, "..."),
        (None, prose("no id", 12)),
    ]
    labels = [
        *((doc_id, 1, 0) for doc_id in range(20)),
        (1, 1, 0),
        (56, 0, 0),
        (57, 0, 1),
        (58, None, 0),
        (None, 1, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=edge_case_documents(),
        benchmark=items,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def given_corpus():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["odd_corpus", "empty_corpus", "given_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
