import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from wavegrade.session import build_session
from wavegrade.sources.store import Layout, SignalStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session that retries failed tasks once, in a time zone whose DST gap must not affect any result."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wavegrade-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Cut the overhead of hundreds of tiny jobs: class loading, JIT compilation and forking for file permissions.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"
            " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the fleet tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def several_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small shuffles run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> SignalStore:
    return SignalStore(spark, str(tmp_path / "store")).create()


@pytest.fixture
def live_store(spark: SparkSession, tmp_path: Path) -> SignalStore:
    return SignalStore(
        spark, str(tmp_path / "store"), layout=Layout.live(1000)
    ).create()


@pytest.fixture(
    params=[Layout(), Layout(updatable=True), Layout.live(1000)],
    ids=["batch", "updatable", "live"],
)
def any_store(
    spark: SparkSession, tmp_path: Path, request: pytest.FixtureRequest
) -> SignalStore:
    """Create a store with each layout, then reopen it without specifying the layout."""
    SignalStore(spark, str(tmp_path / "store"), layout=request.param).create()
    return SignalStore(spark, str(tmp_path / "store"))
