import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.session import build_session
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables

SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn600m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Log timestamps are UTC. A zone with a DST transition in the sample period exposes any time zone dependence.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Spark session with broadcast joins disabled, simulating lookup tables too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.shoptrail.broadcastLimitBytes", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def background():
    """Thread pool for running a module's slow queries concurrently, since a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
