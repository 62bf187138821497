import pytest

from tests.llm.support import make_edge_case_tables, write_tables


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Data directory with text tables of edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Data directory with empty text tables."""
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["shared_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the shared, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
