"""Queries that run the strategy's jobs, from the market panel to the metrics."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import point_in_time
from tickloom.errors import JobStopped
from tickloom.operators.cleaning import clean_news
from tickloom.plans import stages
from tickloom.plans.catch_up import IncrementalRun
from tickloom.plans.runs import Run
from tickloom.queries.common import (
    clean_bars,
    default_strategy,
    load_lexicon_classifier,
    market_panel,
    create_workspace_with,
)
from tickloom.runtime import new_scratch_path
from tickloom.schemas import DAY_KEY
from tickloom.sources import workspace as datasets
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import OutputWorkspace


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split-adjusted clean bars with the detected stock splits."""
    return stages.adjust_splits(
        create_workspace_with(datasets.CLEAN_BARS, clean_bars(spark, data_dir))
    )


def returns_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, volatility and liquidity per ticker and day."""
    return stages.build_panel(
        create_workspace_with(datasets.CLEAN_BARS, clean_bars(spark, data_dir))
    )


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily news sentiment to the returns panel."""
    inputs = Inputs(spark, data_dir)
    workspace = create_workspace_with(
        datasets.PANEL, market_panel(spark, data_dir, sifted=True)
    )
    workspace.write(datasets.CLEAN_NEWS, clean_news(inputs.raw_news(), sifted=True))
    return stages.build_feature_store(workspace, load_lexicon_classifier(inputs))


def alpha_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature store with the three signals, volatility regime and combined alpha."""
    features = default_strategy(spark, data_dir).features()
    return stages.build_signals(create_workspace_with(datasets.FEATURES, features))


def alpha_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the signals as sorted CSV and read them back."""
    signals = default_strategy(spark, data_dir).signals()
    return stages.export_alpha_report(create_workspace_with(datasets.SIGNALS, signals))


def portfolio_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liquidity flag, target weight and execution cost per ticker and day."""
    signals = default_strategy(spark, data_dir).signals()
    return stages.build_targets(
        create_workspace_with(datasets.SIGNALS, signals)
    ).select(
        *DAY_KEY,
        *("close", "ret_1d", "regime", "alpha_combined"),
        *("liquidity_ok", "target_weight_raw", "exec_cost_bps"),
    )


def strategy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's daily ledger from raw bars and news in one pass."""
    return default_strategy(spark, data_dir).store_ledger(
        OutputWorkspace.scratch(spark)
    )


def strategy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ticker performance metrics from raw bars and news without writing datasets."""
    return default_strategy(spark, data_dir).metrics()


def full_strategy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs on the scoped tickers' JSON downloads and return the metrics."""
    inputs = Inputs(spark, data_dir)
    run = Run(OutputWorkspace.scratch(spark), load_lexicon_classifier(inputs))
    return run.from_downloads(inputs.run_scopes(), inputs)


def scoped_strategy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each scope on its date range of the raw feeds and return its status and metrics."""
    inputs = Inputs(spark, data_dir)
    return Run(
        OutputWorkspace.scratch(spark), load_lexicon_classifier(inputs)
    ).in_scopes(inputs.run_scopes(), inputs)


def strategy_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run before sizing with the kill switch, then resume it and return the metrics."""
    inputs = Inputs(spark, data_dir)
    run = Run(OutputWorkspace.scratch(spark), load_lexicon_classifier(inputs))
    with suppress(JobStopped):
        replace(run, kill_switch=lambda: True).from_feeds(inputs)
    return run.from_feeds(inputs, resume=True)


def strategy_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new downloads to a stored run and return the restated ledger with previous values."""
    inputs = Inputs(spark, data_dir)
    run = IncrementalRun(
        spark, new_scratch_path(spark), load_lexicon_classifier(inputs)
    )
    run.begin(1, inputs.raw_bars(), inputs.raw_news())
    run.catch_up(2, inputs.bar_responses(), inputs.news_pages())
    return run.restated_ledger(2)


def shared_capital_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger of a single portfolio in which all tickers share capital."""
    workspace = create_workspace_with(
        datasets.LEDGER, default_strategy(spark, data_dir).ledger()
    )
    return stages.store_portfolio(workspace, workspace.read(datasets.LEDGER))


def strategy_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker at three capital levels with a 5% volume participation limit."""
    targets = default_strategy(spark, data_dir).targets()
    return stages.measure_capacity(create_workspace_with(datasets.TARGETS, targets))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Friday's point-in-time target and account values with the full-data backtest."""
    return point_in_time.point_in_time_backtest(default_strategy(spark, data_dir))
