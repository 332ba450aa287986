"""Volatility regime analytics: per-ticker periods, market breadth and account performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import performance
from tickloom.functions.signals import RISK_OFF, RISK_ON
from tickloom.functions.windows import ticker_window, expanding_window
from tickloom.operators.series import Series, running_sum
from tickloom.runtime import checkpointed
from tickloom.schemas import DAY_KEY


def regime_spells(panel: DataFrame) -> DataFrame:
    """Return one row per ticker and contiguous ``regime`` period, with its compound return."""
    previous_regime = F.lag("regime").over(ticker_window())
    return (
        panel.withColumn("starts_spell", ~F.col("regime").eqNullSafe(previous_regime))
        .withColumn(
            "spell_no",
            F.count_if("starts_spell")
            .over(expanding_window(ticker_window()))
            .cast("int"),
        )
        .groupBy("ticker", "spell_no", "regime")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            performance.compound_return(F.col("ret_1d")).alias("spell_return"),
            F.max("vol_21d").alias("peak_vol"),
        )
    )


def market_breadth(targets: DataFrame) -> DataFrame:
    """Aggregate volatility, liquidity and signal metrics across all tickers for each date.

    The exact median is computed from row numbers in sorted order, because Spark's ``median`` would
    hold all values for a date in one task's memory.
    """
    is_risk_off = F.col("regime") == RISK_OFF
    flagged = targets.select(
        *DAY_KEY,
        *("ret_1d", "target_weight_raw", "alpha_combined", "vol_21d", "liquidity_ok"),
        is_risk_off.cast("double").alias("risk_off"),
        (is_risk_off & (F.lag("regime").over(ticker_window()) == RISK_ON)).alias(
            "entered"
        ),
    )
    by_volatility = Series(("date",), ("vol_21d", "ticker"))
    non_null_count = running_sum(F.when(F.col("vol_21d").isNotNull(), 1))
    ranked = by_volatility.accumulate(
        by_volatility.split(checkpointed(flagged)),
        place=non_null_count,
        places=non_null_count.overall(),
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("places") - 1) <= 1
    return ranked.groupBy("date").agg(
        F.count("*").alias("n_tickers"),
        F.avg("risk_off").alias("risk_off_share"),
        F.avg("liquidity_ok").alias("liquid_share"),
        F.count_if("entered").alias("entered_risk_off"),
        F.avg("ret_1d").alias("mean_return"),
        F.avg("target_weight_raw").alias("mean_target"),
        F.avg("alpha_combined").alias("mean_alpha"),
        F.avg(F.when(is_median_row, F.col("vol_21d"))).alias("median_vol"),
    )


def regime_performance(ledger: DataFrame) -> DataFrame:
    """Aggregate each account's performance by the ``regime`` known at the start of each day."""
    previous_state = F.lag(F.struct("regime", "nav", "position_weight")).over(
        ticker_window()
    )
    returns = F.col("strategy_ret_1d")
    return (
        ledger.withColumn("before", previous_state)
        .filter(F.col("before").isNotNull())
        .groupBy("ticker", F.col("before.regime").alias("regime"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum(F.col("nav") - F.col("before.nav")).alias("pnl"),
            performance.total_cost(F.col("trade_cost")).alias("total_cost"),
            F.avg("before.position_weight").alias("avg_weight"),
            performance.avg_daily_return(returns).alias("avg_daily_return"),
            performance.sharpe(returns).alias("sharpe"),
        )
    )
