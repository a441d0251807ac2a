from __future__ import annotations

import os

import pytest

from tests.builders import SMALL_SLICE_CONF, write_shop_tables
from tests.odd_shop import write_edge_case_shop
from tillflow.session import get_local_session, session_settings
from tillflow.sinks.parquet import ParquetStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with a half-hour offset and DST, neither of which may affect results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def sliced(spark):
    with session_settings(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture
def parquet_store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("empty"))
