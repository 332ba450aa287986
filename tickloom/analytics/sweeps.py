"""Parameter sweeps: backtest every ticker against every row of a configuration table.

Parameters are stored as columns and joined in after the shuffle by ticker, so the feeds are read,
scored and shuffled once, and the query plan does not grow with the number of configurations.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, StrategyConfig, config_validation_error
from tickloom.functions import performance
from tickloom.operators.ledger import (
    compute_capped_positions,
    with_rebalance_flag,
    compute_nav,
)
from tickloom.operators.metrics import METRICS, performance_metrics
from tickloom.operators.portfolio import size_positions
from tickloom.operators.rolling import with_rolling_statistic, zscore
from tickloom.operators.series import Series, running_last
from tickloom.operators.signals import (
    VOLATILITY,
    clip_zscores,
    with_combined_alpha,
    with_regime,
)
from tickloom.operators.splits import SPLIT_KEY, dated_by_stretch, rows_by_split
from tickloom.operators.validation import LEDGER_INPUT_COLUMNS
from tickloom.runtime import broadcast_if_small, checkpointed
from tickloom.schemas import DAY_KEY, LEDGER_VALUES, SWEPT_PARAMETERS

logger = logging.getLogger(__name__)

SHARPE_TIE_TOLERANCE = 1e-9
"""Sharpe ratios within this tolerance of the best count as ties."""

SWEPT_FEATURES = ["date", "close", "ret_1d", "adv_dollars_20d", "sent_mean"]
"""The feature columns that a sweep reads for each ticker."""

_LOOKBACKS = ["vol_lookback", "mom_lookback", "rev_lookback", "z_window"]
_ACCOUNT_KEYS = ("ticker", "config_id")
_MAX_LOGGED_CONFIGS = 20
# Salt buckets for the join: lookback sets are hashed into them, and histories replicated to each.
_SLOTS = 16


def rejected_configs(configs: DataFrame) -> DataFrame:
    """Return the invalid configurations, with the validation error in ``problem``."""
    return configs.withColumn("problem", config_validation_error()).dropna(
        subset="problem"
    )


def accepted_configs(configs: DataFrame) -> DataFrame:
    """Return the valid configurations and log the first few rejected ones."""
    for row in rejected_configs(configs).orderBy("config_id").take(_MAX_LOGGED_CONFIGS):
        logger.warning("Rejected configuration %s: %s", row.config_id, row.problem)
    return configs.filter(config_validation_error().isNull())


def sweep_ledgers(
    features: DataFrame, configs: DataFrame, base_config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Compute a ledger for every ticker and every valid row of ``configs``.

    Parameters that are not swept come from ``base_config``. Configurations with the same lookbacks
    share one computation of the rolling windows.
    """
    configs = configs.select("config_id", *SWEPT_PARAMETERS.names)
    lookback_sets = checkpointed(
        configs.groupBy(*_LOOKBACKS).agg(F.min("config_id").alias("set_id"))
    )
    settings = base_config.varying(*SWEPT_PARAMETERS.names)
    signals_by_set = _signals_by_lookback_set(
        features, broadcast_if_small(lookback_sets), base_config
    )
    alphas = signals_by_set.join(broadcast_if_small(configs), _LOOKBACKS)
    targets = size_positions(
        with_combined_alpha(with_regime(alphas, settings), settings), settings
    )
    scheduled = with_rebalance_flag(targets, settings.rebalance_freq).select(
        *DAY_KEY,
        "config_id",
        *LEDGER_INPUT_COLUMNS,
        "is_rebalance",
        "max_turnover",
        "initial_capital"
    )
    positions = compute_capped_positions(
        scheduled, settings.max_turnover, _ACCOUNT_KEYS
    )
    ledgers = compute_nav(positions, settings.initial_capital, _ACCOUNT_KEYS)
    return ledgers.select(*DAY_KEY, "config_id", *LEDGER_VALUES)


def parameter_sweep(
    features: DataFrame, configs: DataFrame, base_config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Compute performance metrics for every ticker and configuration."""
    metrics = performance_metrics(
        sweep_ledgers(features, configs, base_config), _ACCOUNT_KEYS
    )
    return metrics.select("config_id", "ticker", *METRICS)


def walk_forward_config_choice(ledgers: DataFrame, splits: DataFrame) -> DataFrame:
    """Select each split's best configuration by training Sharpe ratio, with its test Sharpe ratio.

    Each ledger row is pre-aggregated once into the moments of its date interval. These are then
    merged for each training and test period.
    """
    returns = F.col("strategy_ret_1d")
    in_test = F.col("in_test")
    days, mean = F.col("days"), F.col("mean")
    interval_moments = (
        dated_by_stretch(ledgers, splits)
        .groupBy(*_ACCOUNT_KEYS, "date")
        .agg(
            F.count(returns).alias("days"),
            F.avg(returns).alias("mean"),
            F.var_pop(returns).alias("variance"),
        )
    )
    period_window = Window.partitionBy(*SPLIT_KEY, "config_id", "in_test")
    period_mean = F.try_divide(
        F.sum(days * mean).over(period_window), F.sum(days).over(period_window)
    )
    sum_sq_dev = days * (F.col("variance") + (mean - F.col("period_mean")) ** 2)

    def compute_sharpe(in_period: Column) -> Column:
        total, count = (F.sum(F.when(in_period, value)) for value in (sum_sq_dev, days))
        stddev = F.sqrt(F.try_divide(total, count - 1))
        return performance.sharpe_of(
            F.max(F.when(in_period, F.col("period_mean"))), stddev
        )

    scores = (
        rows_by_split(interval_moments, splits)
        .withColumn("period_mean", period_mean)
        .groupBy(*SPLIT_KEY, "config_id")
        .agg(
            compute_sharpe(~in_test).alias("train_sharpe"),
            compute_sharpe(in_test).alias("test_sharpe"),
        )
    )
    best_sharpe = F.max("train_sharpe").over(Window.partitionBy(*SPLIT_KEY))
    output_columns = ["config_id", "train_sharpe", "test_sharpe"]
    return (
        scores.withColumn("best", best_sharpe)
        .filter(F.col("train_sharpe") >= F.col("best") - SHARPE_TIE_TOLERANCE)
        .groupBy(*SPLIT_KEY)
        .agg(*(F.min_by(name, "config_id").alias(name) for name in output_columns))
    )


def _signals_by_lookback_set(
    features: DataFrame, lookback_sets: DataFrame, base_config: StrategyConfig
) -> DataFrame:
    """Compute the three daily signals and forward-filled volatility for each lookback set."""

    def with_returns(day: Column, index: Column) -> Column:
        def trailing_return(lookback_col: str) -> Column:
            return (
                F.try_divide(
                    day["close"], F.get("days", index - F.col(lookback_col))["close"]
                )
                - 1.0
            )

        momentum = trailing_return("mom_lookback")
        reversion = -trailing_return("rev_lookback")
        return day.withField("rise", momentum).withField("fall", reversion)

    # One row per date bounds the size of a ticker's array, and any lookback is an index offset.
    day = F.struct(*SWEPT_FEATURES)
    expanded_features = (
        features.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS - 1))))
        .join(lookback_sets, F.col("slot") == F.pmod(F.hash("set_id"), F.lit(_SLOTS)))
        .select(
            "ticker", "set_id", *_LOOKBACKS, F.inline(F.transform("days", with_returns))
        )
    )
    series = Series(("ticker", "set_id"), ("date",))
    raw_signals = {
        "z_trend": F.col("rise"),
        "z_reversion": F.col("fall"),
        "z_sentiment": F.zeroifnull("sent_mean"),
    }
    zscores = with_rolling_statistic(
        expanded_features, series, F.col("z_window"), zscore, **raw_signals
    )
    alphas = with_rolling_statistic(
        zscores.withColumns(clip_zscores(base_config)),
        series,
        F.col("vol_lookback"),
        lambda value, mean, stddev: stddev,
        vol=F.col("ret_1d"),
    )
    return series.accumulate(alphas, **{VOLATILITY: running_last(F.col("vol"))}).fillna(
        0.0, VOLATILITY
    )
