"""Batch jobs for the strategy's stages. Each reads upstream datasets and writes its own output.

If an input is missing, the job fails with the name of the upstream job to run. Reruns overwrite
the previous output. Tables are bucketed by ticker, so no job from the panel through the report
shuffles bar data.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics import capacity, shared_capital
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.models.factors import N_FACTORS, fit_factor_model
from tickloom.operators.adjustment import MIN_SPLIT_JUMP, adjust_for_splits
from tickloom.operators.features import merge_sentiment, returns_panel
from tickloom.operators.ledger import get_account_series, position_ledger
from tickloom.operators.metrics import (
    format_metrics_summary,
    performance_metrics,
    build_tearsheet_series,
)
from tickloom.operators.portfolio import compute_portfolio_targets
from tickloom.operators.sentiment import (
    Classifier,
    aggregate_daily_sentiment,
    score_news,
)
from tickloom.operators.signals import build_alpha_report, alpha_signals
from tickloom.operators.splits import walk_forward_splits
from tickloom.operators.validation import (
    REQUIRED_COLUMNS,
    filter_valid_targets,
    with_validation_columns,
    run_sanity_checks,
)
from tickloom.plans.controls import (
    KillSwitch,
    environment_switch,
    log_problems,
    stop_if,
)
from tickloom.runtime import spread
from tickloom.schemas import BARS, DAY_KEY, LEDGER_VALUES
from tickloom.sources import workspace as datasets
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import Dataset, OutputWorkspace

logger = logging.getLogger(__name__)


def adjust_splits(
    workspace: OutputWorkspace, min_jump: float = MIN_SPLIT_JUMP
) -> DataFrame:
    """Write a split-adjusted copy of the clean bars, along with the detected stock splits."""
    bars = spread(workspace.read(datasets.CLEAN_BARS), "ticker")
    adjusted = workspace.write(
        datasets.ADJUSTED_BARS, adjust_for_splits(bars, min_jump)
    )
    splits = adjusted.filter(F.col("split_ratio") != 1).select(*DAY_KEY, "split_ratio")
    workspace.write(datasets.STOCK_SPLITS, splits)
    return adjusted


def build_panel(
    workspace: OutputWorkspace,
    config: StrategyConfig = DEFAULTS,
    source: Dataset = datasets.CLEAN_BARS,
) -> DataFrame:
    """Write returns, volatility and liquidity for the clean or adjusted bars, with a CSV export."""
    bars = workspace.read(source).select(*BARS.names)
    panel = workspace.write(
        datasets.PANEL, returns_panel(spread(bars, "ticker"), config)
    )
    workspace.write(datasets.PANEL_CSV, panel)
    return panel


def store_scored_news(
    workspace: OutputWorkspace,
    news: DataFrame,
    classifier: Classifier | None,
    batch_size: int | None = None,
) -> DataFrame:
    """Score clean news and write the result, so the classifier runs only once per article."""
    scored_news = workspace.write(
        datasets.SCORED_NEWS, score_news(news, classifier, batch_size)
    )
    workspace.write(datasets.SCORED_NEWS_CSV, scored_news)
    return scored_news


def store_daily_sentiment(
    workspace: OutputWorkspace, scored_news: DataFrame
) -> DataFrame:
    """Aggregate scores by ticker and date and write the result, with a date-sorted CSV export."""
    sentiment = workspace.write(
        datasets.DAILY_SENTIMENT, aggregate_daily_sentiment(scored_news)
    )
    workspace.write(datasets.DAILY_SENTIMENT_CSV, sentiment)
    return sentiment


def merge_features(
    workspace: OutputWorkspace, sentiment: Dataset = datasets.DAILY_SENTIMENT
) -> DataFrame:
    """Join the panel with daily ``sentiment`` and write the result as Parquet and CSV."""
    merged = merge_sentiment(workspace.read(datasets.PANEL), workspace.read(sentiment))
    features = workspace.write(datasets.FEATURES, merged)
    workspace.write(datasets.FEATURES_CSV, features)
    return features


def build_feature_store(
    workspace: OutputWorkspace,
    classifier: Classifier | None,
    batch_size: int | None = None,
) -> DataFrame:
    """Score the clean news, aggregate it by day and join it to the panel, writing each result."""
    news = workspace.read(datasets.CLEAN_NEWS)
    workspace.require(datasets.PANEL)
    store_daily_sentiment(
        workspace, store_scored_news(workspace, news, classifier, batch_size)
    )
    return merge_features(workspace)


def build_signals(
    workspace: OutputWorkspace, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Write the features with their alpha signals, regime and blended signal."""
    features = spread(workspace.read(datasets.FEATURES), "ticker")
    return workspace.write(datasets.SIGNALS, alpha_signals(features, config))


def export_alpha_report(workspace: OutputWorkspace) -> DataFrame:
    """Export the signals as CSV, globally sorted by ticker and date when read in filename order."""
    return workspace.write(
        datasets.ALPHA_REPORT, build_alpha_report(workspace.read(datasets.SIGNALS))
    )


def build_targets(
    workspace: OutputWorkspace,
    config: StrategyConfig = DEFAULTS,
    kill_switch: KillSwitch = environment_switch,
) -> DataFrame:
    """Write the signals with their target weights and execution costs."""
    stop_if(kill_switch, "targets")
    alphas = workspace.read(datasets.SIGNALS)
    return workspace.write(datasets.TARGETS, compute_portfolio_targets(alphas, config))


def store_ledger(
    workspace: OutputWorkspace, targets: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Validate targets, report rejected tickers and write the ledger for the valid ones."""
    flagged = with_validation_columns(targets)
    rejected = run_sanity_checks(flagged).filter(~F.col("passed"))
    log_problems(
        workspace.write(datasets.REJECTED_TICKERS, rejected), "Rejected targets"
    )
    ledger = workspace.write(
        datasets.LEDGER, position_ledger(filter_valid_targets(flagged), config)
    )
    workspace.write(datasets.LEDGER_CSV, ledger)
    return ledger


def store_report(
    workspace: OutputWorkspace, ledger: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Write the full metrics, their JSON export and the tear sheet tables for a stored ledger."""
    accounts = get_account_series(ledger)
    logger.info(
        "Walk-forward splits available: %d", walk_forward_splits(ledger).count()
    )
    segments = accounts.split(
        ledger.select(*accounts.keys, *accounts.order, *LEDGER_VALUES)
    )
    metrics = workspace.write(datasets.METRICS, performance_metrics(segments))
    workspace.write(datasets.TEARSHEET, build_tearsheet_series(segments, config))
    workspace.write(datasets.METRICS_JSON, metrics.drop("n_days"))
    workspace.write(datasets.SUMMARY, format_metrics_summary(metrics))
    return metrics


def store_portfolio(
    workspace: OutputWorkspace, ledger: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Build a shared-capital portfolio from a stored ledger with one row per ticker and date.

    Writes the post-rebalance weights, metrics and portfolio ledger. Returns the portfolio ledger.
    """
    calendar = shared_capital.portfolio_calendar(ledger, config)
    allocations = shared_capital.portfolio_weights(ledger, calendar)
    weights = workspace.write(datasets.PORTFOLIO_WEIGHTS, allocations)
    portfolio_entries = shared_capital.portfolio_ledger(
        ledger, calendar, weights, config
    )
    portfolio = workspace.write(datasets.PORTFOLIO_LEDGER, portfolio_entries)
    metrics = performance_metrics(
        portfolio.withColumn("account", F.lit("all")), by=["account"]
    )
    workspace.write(datasets.PORTFOLIO_METRICS, metrics.drop("account", "n_days"))
    return portfolio


def measure_capacity(
    workspace: OutputWorkspace,
    capital_levels: Sequence[int] = capacity.CAPITAL_LEVELS,
    max_participation_rate: float = capacity.MAX_PARTICIPATION_RATE,
    config: StrategyConfig = DEFAULTS,
) -> DataFrame:
    """Simulate volume-capped fills for the stored targets; write them and a capacity report."""
    targets = spread(workspace.read(datasets.TARGETS), "ticker")
    simulated_fills = capacity.daily_fills(
        targets, capital_levels, max_participation_rate, config
    )
    fills = workspace.write(datasets.DAILY_FILLS, simulated_fills)
    return workspace.write(datasets.CAPACITY, capacity.capacity_report(fills))


def build_risk_model(
    workspace: OutputWorkspace, n_factors: int = N_FACTORS
) -> DataFrame:
    """Fit a factor model to the stored panel.

    Writes the daily factor values and the loadings. Returns the loadings.
    """
    model = fit_factor_model(workspace.read(datasets.PANEL), n_factors)
    workspace.write(datasets.RISK_FACTORS, model.factors)
    return workspace.write(datasets.RISK_LOADINGS, model.loadings)


def run_backtest(
    workspace: OutputWorkspace,
    config: StrategyConfig = DEFAULTS,
    inputs: Inputs | None = None,
    kill_switch: KillSwitch = environment_switch,
) -> DataFrame:
    """Write the ledger and report for the stored targets, or the ``inputs`` target feed if given.

    Feature and signal columns stay in the stored targets and are not duplicated in the ledger.
    """
    stop_if(kill_switch, "backtest")
    if inputs:
        targets = inputs.target_feed()
    else:
        stored = workspace.read(datasets.TARGETS)
        input_columns = {*REQUIRED_COLUMNS, *get_account_series(stored).order}
        targets = stored.select(
            *(name for name in stored.columns if name in input_columns)
        )
    return store_report(workspace, store_ledger(workspace, targets, config), config)
