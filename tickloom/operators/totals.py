"""Running totals on each ledger row, so metrics can be computed without scanning the history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions import performance
from tickloom.functions.accounting import drawdown
from tickloom.functions.numeric import EPSILON, annualised
from tickloom.functions.windows import ticker_window, expanding_window
from tickloom.operators.metrics import METRICS

_SUM_FIELDS = ("days", "returns", "squares", "wins", "traded", "paid")
_FIELDS = (*_SUM_FIELDS, "first_nav", "peak_nav", "deepest")

TOTALS = StructField(
    "totals", StructType([StructField(name, DoubleType()) for name in _FIELDS])
)


def with_running_totals(ledger: DataFrame, opening_totals: Column) -> DataFrame:
    """Add ``totals``, continuing from ``opening_totals``, which is null for a new account."""
    nav = F.col("nav")
    returns = F.col("strategy_ret_1d")
    window = expanding_window(ticker_window())
    wins = (returns > EPSILON).cast("double")
    terms = (
        F.lit(1.0),
        returns,
        returns * returns,
        wins,
        F.col("turnover"),
        F.col("trade_cost"),
    )
    totals = {
        name: F.zeroifnull(opening_totals[name]) + F.sum(term).over(window)
        for name, term in zip(_SUM_FIELDS, terms, strict=True)
    }
    totals["first_nav"] = F.coalesce(
        opening_totals["first_nav"], F.first(nav).over(window)
    )
    totals["peak_nav"] = F.greatest(opening_totals["peak_nav"], F.max(nav).over(window))
    max_drawdown = F.least(
        opening_totals["deepest"], F.min(drawdown(nav, F.col("peak_nav"))).over(window)
    )
    rows = ledger.withColumns(totals).withColumn("deepest", max_drawdown)
    return rows.select(*ledger.columns, F.struct(*_FIELDS).alias(TOTALS.name))


def metrics_from_totals(ledger: DataFrame) -> DataFrame:
    """Compute each account's ten metrics from the ``totals`` on its latest row."""
    latest_values = (
        F.max_by(name, "date").alias(name) for name in ("nav", TOTALS.name)
    )
    closing_totals = (
        ledger.groupBy("ticker")
        .agg(*latest_values)
        .select("ticker", "nav", f"{TOTALS.name}.*")
    )
    days = F.col("days")
    mean = F.col("returns") / F.col("days")
    # Numerically stable: an account's first return is 0, so stddev is never tiny relative to the mean.
    stddev = F.sqrt(F.try_divide(F.col("squares") - mean * F.col("returns"), days - 1))
    total_return = F.try_divide("nav", "first_nav") - 1.0
    metrics = {
        "total_return": total_return,
        "annual_return": performance.yearly_rate(total_return, days),
        "annual_vol": annualised(stddev),
        "sharpe": performance.sharpe_of(mean, stddev),
        "max_drawdown": F.col("deepest"),
        "avg_turnover": F.col("traded") / days,
        "total_cost": F.col("paid"),
        "final_nav": F.col("nav"),
        "win_rate": F.col("wins") / days,
        "avg_daily_return": mean,
    }
    return closing_totals.select(
        "ticker", *(metrics[name].alias(name) for name in METRICS)
    )
