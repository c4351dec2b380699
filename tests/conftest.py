import os
from pathlib import Path

import pytest

from hotfire.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, start_session
from hotfire.sources.outputs import OutputFolder
from tests.awkward import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "hotfire-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # With hundreds of tiny queries, the JVM's optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Results must not depend on the session time zone; this one has a DST transition during the synthetic runs.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small synthetic edge-case dataset and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder.at(spark, tmp_path / "out")


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task row limit to 64 so that small inputs exercise the large-input code paths."""
    with settings(spark, {MAX_GROUP_ROWS: 64}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins for all side tables."""
    with settings(
        spark, {MAX_BROADCAST_ROWS: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
