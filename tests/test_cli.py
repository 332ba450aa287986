"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_sorted_tuples, values
from tickloom import cli
from tickloom.config import StrategyConfig
from tickloom.plans.incremental import FeatureTables
from tickloom.plans.strategy import Strategy
from tickloom.queries import load_sql
from tickloom.queries.common import load_lexicon_classifier
from tickloom.sources import workspace as datasets
from tickloom.sources.inputs import Inputs
from tickloom.streaming.feeds import CleanBarStream


@pytest.fixture
def run(workspace, awkward_dir):
    return lambda *args: cli.main(
        ["--input", awkward_dir, "--output", workspace.root, *args]
    )


def test_errors_print_message_and_return_nonzero_exit_code(run, capsys):
    assert run("panel") == run("query") == run("signals", "--z-window", "1") == 1
    stderr = capsys.readouterr().err
    assert "run the 'clean' job first" in stderr
    assert "the 'query' job needs --query" in stderr
    assert "z_window must be" in stderr


def test_sequential_jobs_match_single_plan(run, workspace, awkward_dir):
    for job in ("clean", "panel", "features", "signals", "targets", "backtest"):
        assert run(job, "--vol-target", "0.3") == 0
    inputs = Inputs(workspace.spark, awkward_dir)
    config = StrategyConfig(vol_target=0.3)
    expected = Strategy(
        inputs.raw_bars(), inputs.raw_news(), load_lexicon_classifier(inputs), config
    ).metrics()
    assert_same_rows(workspace.read(datasets.METRICS), expected)


def test_run_applies_scope_and_regime_weights(run, workspace):
    scope_args = ["--tickers", "A", "ABSENT", "--end", "2021-12-31"]
    assert (
        run("run", *scope_args, "--risk-on-weights", "1", "0", "0", "--batch-size", "7")
        == 0
    )
    status = collect_sorted_tuples(
        workspace.read(datasets.SCOPE_STATUS), "ticker", "status"
    )
    assert status == [("A", "ok"), ("ABSENT", "no_bars")]
    risk_on_rows = (
        workspace.read(datasets.SIGNALS).filter("regime = 'risk_on'").dropna().collect()
    )
    assert risk_on_rows and all(
        row.alpha_combined == row.alpha_trend for row in risk_on_rows
    )
    assert {(row.ticker, row.date.year <= 2021) for row in risk_on_rows} == {
        ("A", True)
    }


def test_trained_classifier_scores_news(run, workspace):
    assert (
        run("train-classifier")
        == run("train-classifier")
        == run("clean")
        == run("panel")
        == 0
    )
    assert run("features", "--classifier", f"learned:{workspace.root}/classifier") == 0
    scored_df = workspace.read(datasets.SCORED_NEWS)
    assert scored_df.count() == workspace.read(datasets.CLEAN_NEWS).count()
    assert set(values(scored_df, "sentiment_score")) == {-1.0, 0.0, 1.0}


def test_query_result_is_written_under_query_name(run, workspace, awkward_dir):
    assert run("query", "--query", "bar_gaps") == 0
    stored_df = workspace.spark.read.parquet(f"{workspace.root}/queries/bar_gaps")
    assert_same_rows(stored_df, run_sql(load_sql("bar_gaps"), awkward_dir))


def test_initial_refresh_builds_feature_store(run, workspace, awkward_dir):
    assert run("refresh", "--load-no", "0") == run("compact-loads") == 0
    stored_df = FeatureTables(
        workspace.spark, f"{workspace.root}/incremental", None
    ).read()
    assert all("_compacted" in file for file in stored_df.inputFiles())
    assert_same_rows(stored_df, run_sql(load_sql("feature_store"), awkward_dir))


def test_stream_processes_available_files_in_landing_directory(
    run, workspace, awkward_dir, tmp_path
):
    landing_dir = Path(tmp_path, "landing")
    Inputs(workspace.spark, awkward_dir).raw_bars().write.parquet(
        str(landing_dir / "raw_bars")
    )
    assert run("stream", "--stream", "clean-bars", "--input", str(landing_dir)) == 0
    stored_df = CleanBarStream(
        workspace.spark, f"{workspace.root}/streams/clean-bars"
    ).read()
    assert_same_rows(stored_df, run_sql(load_sql("clean_market"), awkward_dir))
