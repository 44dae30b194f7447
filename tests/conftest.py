import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adstitch.operators.skew import BROADCAST_SETTING, ROWS_PER_SAMPLE_SETTING
from adstitch.session import SESSION_DEFAULTS, configured
from adstitch.sources.folders import Location
from adstitch.sources.tables import BATCH_BYTES_SETTING
from tests.odd_data import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config(map=SESSION_DEFAULTS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "1000")
        # Far from UTC, to expose any result that depends on the session's time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small data: hot key splitting, no broadcast joins, multiple batches."""
    settings = {
        ROWS_PER_SAMPLE_SETTING: "4",
        BROADCAST_SETTING: "0",
        BATCH_BYTES_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide realistic data with default settings, then edge-case data with large-input settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "job"))
