"""Ledger performance metrics and tear sheet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions import performance
from tickloom.functions.accounting import drawdown
from tickloom.operators.ledger import BY_TICKER, get_account_series
from tickloom.operators.rolling import with_rolling_statistic
from tickloom.operators.series import running_count, running_max

METRICS = [
    "total_return",
    "annual_return",
    "annual_vol",
    "sharpe",
    "max_drawdown",
    "avg_turnover",
    "total_cost",
    "final_nav",
    "win_rate",
    "avg_daily_return",
]
"""The ten report metrics, in display order."""


def with_drawdown(ledger: DataFrame, by: Sequence[str] = BY_TICKER) -> DataFrame:
    """Add ``row_no``, the running ``peak_nav`` and ``drawdown`` within each account."""
    nav = F.col("nav")
    peaks_df = get_account_series(ledger, by).accumulate(
        ledger, row_no=running_count(), peak_nav=running_max(nav)
    )
    return peaks_df.withColumn("drawdown", drawdown(nav, F.col("peak_nav")))


def metric_aggregates() -> dict[str, Column]:
    """Return an aggregate for each of ``METRICS``, to apply to the output of ``with_drawdown``."""
    nav = F.col("nav")
    row_no = F.col("row_no")
    returns = F.col("strategy_ret_1d")
    return {
        "total_return": performance.total_return(nav, row_no),
        "annual_return": performance.annual_return(nav, row_no),
        "annual_vol": performance.annual_vol(returns),
        "sharpe": performance.sharpe(returns),
        "max_drawdown": performance.max_drawdown(nav, F.col("peak_nav")),
        "avg_turnover": performance.avg_turnover(F.col("turnover")),
        "total_cost": performance.total_cost(F.col("trade_cost")),
        "final_nav": performance.final_nav(nav, row_no),
        "win_rate": performance.win_rate(returns),
        "avg_daily_return": performance.avg_daily_return(returns),
    }


def performance_metrics(ledger: DataFrame, by: Sequence[str] = BY_TICKER) -> DataFrame:
    """Compute ``n_days`` and the ten ``METRICS`` per account in a single aggregation."""
    metrics = [aggregate.alias(name) for name, aggregate in metric_aggregates().items()]
    return (
        with_drawdown(ledger, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n_days"), *metrics)
    )


def build_tearsheet_series(
    ledger: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Build the four tear sheet time series: NAV, drawdown, weight and rolling Sharpe ratio."""
    series_df = with_rolling_statistic(
        with_drawdown(ledger),
        get_account_series(ledger),
        config.sharpe_window,
        lambda _, mean, deviation: performance.rolling_sharpe(mean, deviation),
        rolling_sharpe_63d=F.col("strategy_ret_1d"),
    )
    key_cols = [
        name for name in ("ingest_seq", "ticker", "date") if name in ledger.columns
    ]
    return series_df.select(
        *key_cols, "nav", "drawdown", "position_weight", "rolling_sharpe_63d"
    )


def format_metrics_summary(metrics: DataFrame) -> DataFrame:
    """Format the tear sheet summary as one line per ticker and metric."""
    value = F.col("value")
    formatted_value = F.when(value.isNull(), "nan").otherwise(
        F.format_string("%.4f", value)
    )
    return metrics.unpivot("ticker", METRICS, "metric", "value").select(
        "ticker",
        F.array_position(F.lit(METRICS), F.col("metric")).cast("int").alias("line_no"),
        "metric",
        "value",
        F.concat_ws(": ", "metric", formatted_value).alias("line"),
    )
