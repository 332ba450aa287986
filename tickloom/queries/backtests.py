"""Queries that validate, backtest and analyse the target feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import accounts, scenarios, uncertainty
from tickloom.operators import metrics, splits, validation
from tickloom.plans import stages
from tickloom.queries.common import build_feed_ledger, load_feed_targets
from tickloom.runtime import checkpointed
from tickloom.schemas import DAY_KEY, LEDGER_VALUES
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import OutputWorkspace


def sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's violation count per rule and whether it passed validation."""
    return validation.run_sanity_checks(Inputs(spark, data_dir).target_feed())


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's weights, trades, costs and net asset value."""
    ledger = stages.store_ledger(
        OutputWorkspace.scratch(spark), Inputs(spark, data_dir).target_feed()
    )
    return ledger.select("ingest_seq", *DAY_KEY, *LEDGER_VALUES)


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest job and return its ten performance metrics for each account."""
    report = stages.run_backtest(
        OutputWorkspace.scratch(spark), inputs=Inputs(spark, data_dir)
    )
    return report.select("ticker", *metrics.METRICS)


def tearsheet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's equity curve, drawdown, weight and rolling Sharpe ratio."""
    return metrics.build_tearsheet_series(build_feed_ledger(spark, data_dir))


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted line per account and metric."""
    return metrics.format_metrics_summary(
        metrics.performance_metrics(build_feed_ledger(spark, data_dir))
    )


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's expanding-window train/test splits."""
    return splits.walk_forward_splits(load_feed_targets(spark, data_dir))


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's train and test performance for every walk-forward split."""
    ledger = checkpointed(build_feed_ledger(spark, data_dir))
    return accounts.walk_forward_metrics(ledger, splits.walk_forward_splits(ledger))


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each account across four trading cost levels and three turnover caps."""
    n_scenarios = len(scenarios.COST_PERCENTS) * len(scenarios.CAP_PERCENTS)
    return scenarios.cost_sensitivity(
        load_feed_targets(spark, data_dir, n_scenarios).drop("close")
    )


def buy_and_hold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account with a buy-and-hold benchmark on the same instrument."""
    return accounts.buy_and_hold_comparison(build_feed_ledger(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly and yearly return, turnover and costs."""
    return accounts.period_returns(build_feed_ledger(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's drawdown episodes with their depth and recovery."""
    return accounts.drawdown_episodes(build_feed_ledger(spark, data_dir))


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-day value at risk and expected shortfall at 1% and 5%."""
    return accounts.tail_risk(build_feed_ledger(spark, data_dir))


def book_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily value, P&L, costs and return across all accounts."""
    return accounts.book_daily(build_feed_ledger(spark, data_dir))


def sharpe_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each account's Sharpe ratio."""
    return uncertainty.sharpe_confidence_interval(build_feed_ledger(spark, data_dir))
