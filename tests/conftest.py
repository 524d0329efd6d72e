import os
from pathlib import Path

import pytest

from shiftcost.session import local_session
from shiftcost.sources.tables import InputTables
from tests.awkward_tables import write_edge_case_tables
from tests.worked_example import write_example


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        os.cpu_count(),
        "6g",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session with automatic broadcast joins disabled, to get large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> InputTables:
    return InputTables(
        spark, write_example(tmp_path_factory.mktemp("example") / "tables")
    )


@pytest.fixture
def root(tmp_path) -> str:
    """Return a store root path that does not exist yet."""
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
