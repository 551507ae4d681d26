import os

import pytest
from pyspark.sql import SparkSession

from tests import sample_data
from tests.helpers import LARGE_SCALE_CONF
from wattsleuth.sources import scratch

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder with test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small edge-case dataset in which one account has a third of the readings."""
    directory = tmp_path_factory.mktemp("odd")
    sample_data.write_data_folder(directory)
    return str(directory)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for a single test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def at_scale(configure):
    """Force the large-scale code paths (account slicing and salted joins) on small tables."""
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture
def stored_columns(monkeypatch):
    """Record the column names of each intermediate table written during a test."""
    recorded_columns = []
    original_store = scratch.store

    def store_spy(df, path):
        recorded_columns.append(df.columns)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "store", store_spy)
    return recorded_columns
