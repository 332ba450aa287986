"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import write_edge_case_tables
from tickloom import build_session
from tickloom.operators.series import MAX_ROWS_SETTING
from tickloom.sources.workspace import Dataset, OutputWorkspace

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Far from both UTC and New York, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """A session without auto-broadcast or AQE, giving full large-table plans before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def short_segments(spark: SparkSession) -> Iterator[int]:
    """Lower the per-task row limit so that series longer than 40 rows are split into segments."""
    spark.conf.set(MAX_ROWS_SETTING, "40")
    yield 40
    spark.conf.unset(MAX_ROWS_SETTING)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: three years of feeds for 30 tickers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(sample_dir: str) -> str:
    """Path to the sample variant with nulls, duplicate rows and duplicate keys. May not exist."""
    return str(Path(sample_dir).with_name("odd"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to generated tables for a few tickers, with as many edge cases as the schemas allow."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> OutputWorkspace:
    return OutputWorkspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Capture the DataFrames passed to ``OutputWorkspace.write``, keyed by dataset folder."""
    plans, original_write = {}, OutputWorkspace.write

    def spy_write(
        workspace: OutputWorkspace, dataset: Dataset, df: DataFrame
    ) -> DataFrame:
        plans[dataset.folder] = df
        return original_write(workspace, dataset, df)

    monkeypatch.setattr(OutputWorkspace, "write", spy_write)
    return plans
