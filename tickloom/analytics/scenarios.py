"""Batched scenario backtests: signal ablation, regime gates, trading costs and news timing.

Rows are replicated per variant after the shuffle by ticker, and each variant runs as a separate
account. The feeds are therefore read, scored and shuffled once, regardless of the variant count.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.news_impact import next_session_sentiment
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions import performance, signals
from tickloom.operators.features import feature_store, returns_panel
from tickloom.operators.ledger import (
    compute_capped_positions,
    position_ledger,
    with_rebalance_flag,
    compute_nav,
)
from tickloom.operators.metrics import performance_metrics
from tickloom.operators.portfolio import size_positions
from tickloom.operators.rolling import with_rolling_zscore
from tickloom.operators.sentiment import aggregate_daily_sentiment
from tickloom.operators.signals import (
    VOLATILITY,
    alpha_signals,
    blend_signals,
    with_combined_alpha,
    with_volatility,
)
from tickloom.operators.validation import LEDGER_INPUT_COLUMNS
from tickloom.runtime import checkpointed, spread
from tickloom.schemas import DAY_KEY

COST_PERCENTS = (0, 100, 200, 400)
CAP_PERCENTS = (10, 25, 100)

_ACCOUNT_KEYS = ("ticker", "variant")


def signal_ablation(alphas: DataFrame, config: StrategyConfig = DEFAULTS) -> DataFrame:
    """Backtest the strategy with each signal, the regime gate, or all signals removed."""
    full_alpha = F.col("alpha_combined")
    ablations = {
        "no_trend": blend_signals(config, without="alpha_trend"),
        "no_reversion": blend_signals(config, without="alpha_reversion"),
        "no_sentiment": blend_signals(config, without="alpha_sentiment"),
        "no_gate": blend_signals(
            replace(config, risk_off_weights=config.risk_on_weights)
        ),
    }
    variants = {
        name: F.when(full_alpha.isNotNull(), alpha) for name, alpha in ablations.items()
    }
    ledgers = _backtest_variants(
        alphas, {"full": full_alpha, **variants, "no_alpha": F.lit(0.0)}, config
    )
    metric_cols = [
        "total_return",
        "sharpe",
        "max_drawdown",
        "avg_turnover",
        "total_cost",
    ]
    return performance_metrics(ledgers, _ACCOUNT_KEYS).select(
        *_ACCOUNT_KEYS, *metric_cols, _return_vs_baseline("full")
    )


def gate_comparison(
    alphas: DataFrame,
    gates: Mapping[str, signals.RegimeWeights],
    start: datetime.date,
    config: StrategyConfig = DEFAULTS,
) -> DataFrame:
    """Backtest each named regime gate against ``default``, with accounts opened at ``start``.

    Earlier rows only warm up the windows. Regimes omitted from a gate keep their configured weights.
    """
    all_gates = {"default": {}, **gates}
    blends = {
        name: blend_signals(config.with_gate(gate)) for name, gate in all_gates.items()
    }
    ledgers = _backtest_variants(
        with_volatility(alphas).filter(F.col("date") >= start), blends, config
    )
    metric_cols = [
        "total_return",
        "annual_vol",
        "sharpe",
        "max_drawdown",
        "avg_turnover",
        "total_cost",
    ]
    return performance_metrics(ledgers, _ACCOUNT_KEYS).select(
        "ticker",
        F.col("variant").alias("gate"),
        "n_days",
        *metric_cols,
        _return_vs_baseline("default"),
    )


def news_timing_comparison(
    bars: DataFrame, scored_news: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Compare each account with one that only uses news published before each close."""
    scored_news = checkpointed(
        scored_news.select(*DAY_KEY, "published_utc", "sentiment_score")
    )
    known_at_close = next_session_sentiment(bars, scored_news).select(
        *bars.columns, F.col("sent_mean").alias("known_mean")
    )
    joined = spread(
        feature_store(known_at_close, aggregate_daily_sentiment(scored_news)), "ticker"
    )
    same_day_alphas = alpha_signals(
        with_volatility(returns_panel(joined, config)), config
    )
    rescored = with_rolling_zscore(
        same_day_alphas, config.z_window, known_score=F.col("known_mean")
    )
    column_updates = {
        "same_day": F.col("alpha_combined"),
        "alpha_sentiment": signals.winsorize(F.col("known_score"), config.signal_limit),
    }
    alphas = with_combined_alpha(rescored.withColumns(column_updates), config)
    variants = {"same_day": F.col("same_day"), "next_session": F.col("alpha_combined")}

    def pivot_metric(variant: str, metric: str) -> Column:
        return F.max(F.when(F.col("variant") == variant, F.col(metric))).alias(
            f"{variant}_{metric}"
        )

    variant_metrics = product(variants, ["nav", "strategy_ret_1d", "position_weight"])
    pivoted = (
        _backtest_variants(alphas, variants, config)
        .groupBy(*DAY_KEY)
        .agg(*(pivot_metric(*pair) for pair in variant_metrics))
    )
    weight_gap = F.abs(
        F.col("same_day_position_weight") - F.col("next_session_position_weight")
    )
    returns = [
        performance.total_return(F.col(f"{variant}_nav"), F.col("date")).alias(
            f"{variant}_return"
        )
        for variant in variants
    ]
    sharpe_ratios = [
        performance.sharpe(F.col(f"{variant}_strategy_ret_1d")).alias(
            f"{variant}_sharpe"
        )
        for variant in variants
    ]
    mean_gap = F.avg(weight_gap).alias("mean_weight_gap")
    return pivoted.groupBy("ticker").agg(*returns, *sharpe_ratios, mean_gap)


def cost_sensitivity(
    targets: DataFrame,
    cost_percents: Sequence[int] = COST_PERCENTS,
    cap_percents: Sequence[int] = CAP_PERCENTS,
    config: StrategyConfig = DEFAULTS,
) -> DataFrame:
    """Backtest validated targets for each combination of trading cost level and turnover cap.

    Costs do not affect weights, so weights are computed once per cap. Rows are replicated within
    their existing partitions, so pass the number of variants to ``filter_valid_targets``.
    """
    scheduled = with_rebalance_flag(targets, config.rebalance_freq)
    scheduled = scheduled.withColumn(
        "cap_percent", F.explode(F.lit(list(cap_percents)))
    )
    positions = compute_capped_positions(
        scheduled, F.col("cap_percent") / 100, ("ticker", "cap_percent")
    )
    positions = positions.withColumn(
        "cost_percent", F.explode(F.lit(list(cost_percents)))
    )
    scaled_cost = F.col("exec_cost_bps") * (F.col("cost_percent") / 100)
    account_keys = ("ticker", "cap_percent", "cost_percent")
    ledger = compute_nav(
        positions.withColumn("exec_cost_bps", scaled_cost),
        config.initial_capital,
        account_keys,
    )
    metric_cols = ["total_return", "sharpe", "avg_turnover", "total_cost", "final_nav"]
    return performance_metrics(ledger, account_keys).select(
        "ticker", "cost_percent", "cap_percent", *metric_cols
    )


def _return_vs_baseline(baseline: str) -> Column:
    """Compute a variant's total return minus that of the same ticker's ``baseline`` variant."""
    baseline_return = F.max(F.when(F.col("variant") == baseline, F.col("total_return")))
    return_change = F.col("total_return") - baseline_return.over(
        Window.partitionBy("ticker")
    )
    return return_change.alias("return_change")


def _backtest_variants(
    alphas: DataFrame, blends: dict[str, Column], config: StrategyConfig
) -> DataFrame:
    """Build a ledger per ticker and ``variant``, sizing positions from the variant's signal blend."""
    variant_structs = [
        F.struct(F.lit(name).alias("variant"), alpha.alias("alpha_combined"))
        for name, alpha in blends.items()
    ]
    # Unlike `unpivot`, `inline` preserves the ticker partitioning in Spark's query plan.
    passthrough_cols = [*DAY_KEY, "ret_1d", "adv_dollars_20d", VOLATILITY]
    variants = with_volatility(alphas).select(
        *passthrough_cols, F.inline(F.array(*variant_structs))
    )
    targets = size_positions(variants, config).select(
        *DAY_KEY, "variant", *LEDGER_INPUT_COLUMNS
    )
    return position_ledger(targets, config, _ACCOUNT_KEYS)
