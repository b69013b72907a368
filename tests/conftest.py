"""Shared pytest fixtures for the Spark session, warehouse and test data directories."""

import os
from pathlib import Path

import pytest

from depotflow.session import build_session
from depotflow.sinks.warehouse import Warehouse
from tests import awkward
from tests.frames import write_tables

# The tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a daylight-saving time zone, so that zone-dependent results fail their tests."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=America/Chicago {SHORT_RUN_JVM_OPTIONS}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts_by_size(spark):
    """Disable automatic broadcast joins so that, as with large tables, only hinted DataFrames are broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class LazyDataDirs(dict):
    """Resolve the sample data directories only when a test requests them."""

    def __missing__(self, name):
        return str(
            Path(os.environ["TEST_DATA_DIR"])
            / {"sample": "sf0.01", "long sample": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the input directories of the realistic, edge-case and empty datasets."""
    return LazyDataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )
