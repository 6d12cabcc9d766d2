"""Shared pytest fixtures."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from swipesieve.operators import hot_keys, timeline
from swipesieve.session import build_session
from swipesieve.storage.workspace import Workspace
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Some tests assert that this directory is cleaned up, so it must not be shared with another session.
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        # This zone has a DST transition on 2025-03-09, which exposes time-zone-dependent arithmetic.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Increase the JVM code cache because the tests compile thousands of small queries.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry each failed task once to mimic cluster behavior.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Iterator[Workspace]:
    yield Workspace.open(
        spark, str(tmp_path / "workspace"), f"test_{uuid.uuid4().hex[:12]}"
    )
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to tables with enough fraud cases to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to tables with high enough cardinality that sketch results are approximate."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_batches(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_hot_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key thresholds to a few dozen rows so small tables exercise the skew-handling code paths."""
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(timeline, "MIN_SEGMENT_ROWS", 32)
