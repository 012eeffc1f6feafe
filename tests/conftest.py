"""Shared fixtures for the Spark session and input data."""

import os

import pytest
from pyspark.sql import SparkSession

from rebuy.queries import inputs
from tests.builders import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span several tasks, as they do at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample retail tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small generated tables with nulls, duplicates, ties and window-boundary timestamps."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def panel(spark, data_dir):
    """Materialize the panel from the sample tables."""
    return inputs.materialize_panel(spark, data_dir)
