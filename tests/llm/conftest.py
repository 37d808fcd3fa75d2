import pytest

from tests.llm.corpora import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [
        (5, 1, 0),
        (5, 1, 0),
        (7, None, None),
        (None, 0, 1),
        (-8, 0, 1),
        (404, 1, 0),
    ]
    benchmark = [(1, None), (None, ""), (2, "one")]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), edge_case_documents(), labels, benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["odd_corpus_dir", "small_dir"])
def corpus_dir(request):
    """Parametrize a test over the generated edge-case corpus and the sample corpus."""
    return request.getfixturevalue(request.param)
