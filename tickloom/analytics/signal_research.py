"""Cross-sectional analysis of how well signals rank and predict forward returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.calendar import is_rebalance_day
from tickloom.functions.market import forward_return
from tickloom.functions.numeric import correlation
from tickloom.functions.windows import ticker_window
from tickloom.operators.series import Series, running_count
from tickloom.runtime import checkpointed
from tickloom.schemas import DAY_KEY, SIGNALS

ALL_SIGNALS = [*SIGNALS, "alpha_combined"]

RANK_DECIMALS = 9
"""Decimal places to round to before ranking, so that floating-point error does not break ties."""


def _rank_key(col_name: str) -> Column:
    return F.rint(F.col(col_name) * 10**RANK_DECIMALS)


def _filter_fridays(df: DataFrame) -> DataFrame:
    return df.filter(is_rebalance_day(F.col("date"), "W-FRI"))


def signal_rank_ic(alphas: DataFrame) -> DataFrame:
    """Compute each signal's daily cross-sectional rank correlation with 5-day forward returns."""
    rank_keys = [_rank_key("value").alias("x"), _rank_key("fwd_ret_5d").alias("y")]
    checkpointed_alphas = checkpointed(
        alphas.select(*DAY_KEY, "fwd_ret_5d", *ALL_SIGNALS)
    )
    signals = checkpointed_alphas.unpivot(
        [*DAY_KEY, "fwd_ret_5d"], ALL_SIGNALS, "signal", "value"
    )
    pairs = signals.dropna().select(*DAY_KEY, "signal", *rank_keys)
    by_signal = Series(("date", "signal"), ("x", "ticker"))
    by_return = Series(("date", "signal"), ("y", "ticker"))
    ranked = by_signal.with_average_rank(by_signal.split(pairs), "x_rank")
    ranked = by_return.with_average_rank(by_return.resplit(ranked), "y_rank")
    ticker_count = F.count("*")
    rank_ic = F.when(ticker_count >= 3, correlation(F.col("x_rank"), F.col("y_rank")))
    return ranked.groupBy(*by_signal.keys).agg(
        ticker_count.alias("n_tickers"), rank_ic.alias("rank_ic")
    )


def signal_decay(
    alphas: DataFrame, horizons: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute forward-return correlation and slope per signal, regime and horizon (in rows)."""
    forward_returns = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            forward_return(F.col("close"), horizon).alias("ret"),
        )
        for horizon in horizons
    ]
    signal_value = F.col("value")
    fwd_return = F.col("ret")
    corr = correlation(signal_value, fwd_return)
    slope = F.try_divide(
        F.covar_samp(signal_value, fwd_return), F.var_samp(signal_value)
    )
    return (
        alphas.select(
            "regime", *ALL_SIGNALS, F.array(*forward_returns).alias("outcomes")
        )
        .select("regime", *ALL_SIGNALS, F.inline("outcomes"))
        .unpivot(["regime", "horizon", "ret"], ALL_SIGNALS, "signal", "value")
        .dropna()
        .groupBy("signal", "regime", "horizon")
        .agg(
            F.count("*").alias("n_rows"),
            corr.alias("correlation"),
            F.when(corr.isNotNull(), slope).alias("slope"),
        )
    )


def alpha_quintile_returns(alphas: DataFrame) -> DataFrame:
    """Compute the mean 5-day forward return per combined-alpha quintile for each Friday."""
    rank_key = _rank_key("alpha_combined").alias("rank_key")
    fridays = _filter_fridays(alphas).select(
        *DAY_KEY, "alpha_combined", "fwd_ret_5d", rank_key
    )
    by_alpha = Series(("date",), ("rank_key", "ticker"))
    partitioned = by_alpha.split(checkpointed(fridays).dropna())
    ranked = by_alpha.accumulate(
        partitioned, place=running_count(), places=running_count().overall()
    )
    quintile = F.floor(5 * (F.col("place") - 1) / F.col("places")).cast("int") + 1
    quintile_stats = ranked.groupBy("date", quintile.alias("quintile")).agg(
        F.count("*").alias("n_tickers"),
        F.avg("alpha_combined").alias("mean_alpha"),
        F.avg("fwd_ret_5d").alias("mean_fwd_ret"),
    )
    date_partition = Window.partitionBy("date")
    daily_total = F.sum(F.col("mean_fwd_ret") * F.col("n_tickers")).over(date_partition)
    daily_mean = daily_total / F.sum("n_tickers").over(date_partition)
    return quintile_stats.withColumn("excess_ret", F.col("mean_fwd_ret") - daily_mean)


def weekly_top_alphas(targets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each Friday's ``top_n`` liquid tickers by combined alpha, flagging those new that week.

    Spark also applies the limit before the shuffle, so no task sorts all rows for a Friday.
    """
    candidates = _filter_fridays(targets).filter(F.col("liquidity_ok") == 1)
    alpha_desc = _rank_key("alpha_combined").desc_nulls_last()
    rank_window = Window.partitionBy("date").orderBy(alpha_desc, "ticker")
    selected_last_week = (
        F.lag("date").over(ticker_window()).eqNullSafe(F.date_sub("date", 7))
    )
    return (
        candidates.withColumn("alpha_rank", F.row_number().over(rank_window))
        .filter((F.col("alpha_rank") <= top_n) & F.col("alpha_combined").isNotNull())
        .select(
            "date",
            "alpha_rank",
            "ticker",
            "regime",
            "alpha_combined",
            "target_weight_raw",
        )
        .withColumn("is_new", ~selected_last_week)
    )
