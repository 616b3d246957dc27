"""Shared Spark session and dataset fixtures."""

from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from cartlake.session import session_settings
from tests.builders import write_dataset
from tests.compare import CLUSTER_LIKE_SETTINGS, data_dir
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset to expose any dependence on the session time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .getOrCreate()
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
