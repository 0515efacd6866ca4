import sys

import pytest
from pyspark.sql import SparkSession

from sunledger.workspace import CHECKPOINT_DIR_KEY
from tests.odd_tables import write_odd_tables
from tests.support import data_dir

# The tests run thousands of tiny jobs, so JIT-optimising their generated code never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    # Hadoop spawns a subprocess for each local file it writes.
    FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a half-hour UTC offset with DST to verify that no result depends on the time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a data directory of tables with dirty, edge-case data."""
    return write_odd_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["typical", "odd"])
def folder(request, odd) -> str:
    """Parametrize a test over the typical and the dirty data directories."""
    return odd if request.param == "odd" else data_dir("sf0.01")
