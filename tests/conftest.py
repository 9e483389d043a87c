"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import (
    STRESS_SPARK_CONF,
    settings,
    write_edge_case_tables,
    write_tables,
)
from thinfile.models import classifiers
from thinfile.models.scorecard import Scorecard, load_saved_scorecard


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local, non-UTC session, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("thinfile-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def rough_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins to exercise large-input code paths."""
    with settings(spark, STRESS_SPARK_CONF):
        yield


@pytest.fixture
def large_training(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force trees to train on binned rows, as they do for large training sets."""
    monkeypatch.setattr(classifiers, "MOST_DENSE_ENTRIES", 0)


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def scorecard(spark: SparkSession, awkward_data: str) -> Scorecard:
    return load_saved_scorecard(spark, awkward_data)
