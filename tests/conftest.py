"""Shared fixtures for the Spark session and shop datasets."""

import pytest

from starmart.plans.warehouse_build import build_warehouse
from starmart.session import build_session, using_settings
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import LARGE_DATA_CONF, sample_dir, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        # The suite runs thousands of queries too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with DST to expose timestamp conversions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.fallback": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with using_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """Write the smallest sample exports with the edge-case rows added."""
    return write_exports(
        tmp_path_factory.mktemp("shop"), sample_dir("sf0.001"), **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Return a function that builds a dataset's warehouse once and returns its directory.

    The warehouse is shared, so tests must treat it as read-only.
    """
    warehouse_dirs = {}

    def get_or_build_warehouse(data_dir):
        if data_dir not in warehouse_dirs:
            warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
            build_warehouse(spark, data_dir, warehouse_dir)
            warehouse_dirs[data_dir] = warehouse_dir
        return warehouse_dirs[data_dir]

    return get_or_build_warehouse
