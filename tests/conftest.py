from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hearthline.schemas import INPUT_TABLES
from hearthline.session import build_session
from tests.odd_tables import build_edge_case_tables
from tests.support import get_data_dir, append_input_file


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def shared_dir() -> str:
    """Data directory with the shared test tables."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Data directory with small tables of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in build_edge_case_tables().items():
        append_input_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, [])
    return str(data_dir)
