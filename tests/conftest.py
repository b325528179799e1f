import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.folders import write_tables
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with a half-hour offset and DST to expose implicit UTC assumptions."""
    session = build_session(
        "wakeline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Executor-loss tests track every task completion and fail stages far more often than a cluster would.
            "spark.ui.liveUpdate.period": "0",
            "spark.stage.maxConsecutiveAttempts": "20",
            # On some kernels, loopback TCP can stall when a task and its Python worker both send large batches.
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(spark, data_root, tmp_path_factory):
    """Return the directories of the realistic sample, edge-case and empty datasets, keyed by name."""
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
