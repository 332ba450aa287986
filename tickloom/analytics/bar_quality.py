"""Data quality reports for the price feed: rejected, suspect and missing bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions.calendar import (
    REBALANCE_FREQUENCIES,
    days_between,
    is_rebalance_day,
    is_weekend,
)
from tickloom.functions.market import rolling_volatility, simple_return
from tickloom.functions.windows import forward_fill, ticker_window, expanding_window
from tickloom.operators.cleaning import bar_rejection_reason, dedup_bars
from tickloom.runtime import broadcast_if_small, checkpointed
from tickloom.schemas import BAR_VALUES, DAY_KEY

JUMP_FACTOR = 2.0
"""A close that changes by more than this factor is flagged as a possible unadjusted split."""

STALE_PRICE_ROWS = 4
"""A close equal to this many preceding closes is flagged as a possible trading halt."""

_SALT_BUCKETS = 1024


def rejected_bars(raw_bars: DataFrame) -> DataFrame:
    """Return each raw bar dropped by cleaning, with the reason and its day's first ``ingest_seq``.

    An invalid first record is ``recoverable`` if a later one for the same ticker and date is valid.
    """
    seq = F.col("ingest_seq")
    salted = raw_bars.select(
        seq,
        *DAY_KEY,
        *BAR_VALUES,
        bar_rejection_reason().alias("fault"),
        F.pmod(F.xxhash64(seq), F.lit(_SALT_BUCKETS)).alias("salt"),
    )
    # Replicate each key's summary to the salts its rows use, so duplicates do not skew the join.
    days_with_rejects = (
        salted.groupBy(*DAY_KEY)
        .agg(
            F.min(seq).alias("first_seq"),
            F.max(seq).alias("last_seq"),
            F.bool_or(F.col("fault").isNull()).alias("has_good_copy"),
            F.collect_set("salt").alias("salts"),
        )
        .filter((F.col("last_seq") > F.col("first_seq")) | ~F.col("has_good_copy"))
        .withColumn("salt", F.explode("salts"))
    )
    is_first = seq == F.col("first_seq")
    return (
        salted.join(days_with_rejects, [*DAY_KEY, "salt"])
        .select(
            seq,
            *DAY_KEY,
            *BAR_VALUES,
            "first_seq",
            F.when(is_first, F.col("fault")).otherwise("duplicate").alias("reason"),
            (is_first & F.col("has_good_copy")).alias("recoverable"),
        )
        .filter(F.col("reason").isNotNull())
    )


def suspect_bars(bars: DataFrame) -> DataFrame:
    """Return clean bars that would distort signals, with one flag per anomaly type."""
    close = F.col("close")
    lagged_closes = [
        F.lag(close, n).over(ticker_window()) for n in range(1, STALE_PRICE_ROWS + 1)
    ]
    prev_close = F.col("earlier")[0]
    is_jump = (close > prev_close * JUMP_FACTOR) | (close < prev_close / JUMP_FACTOR)
    flags = {
        "inverted": F.col("high") < F.col("low"),
        "jump": F.coalesce(is_jump, F.lit(False)),
        "frozen": F.col("earlier") == F.array_repeat(close, STALE_PRICE_ROWS),
        "weekend": is_weekend(F.col("date")),
    }
    flagged = bars.withColumn("earlier", F.array(*lagged_closes)).withColumns(flags)
    return flagged.filter(F.greatest(*flags)).select(*DAY_KEY, "close", *flags)


def market_days(bars: DataFrame) -> DataFrame:
    """Return the weekdays on which any ticker has a bar (at most 262 rows per year)."""
    days = bars.filter(~is_weekend(F.col("date"))).select("date").distinct()
    return broadcast_if_small(checkpointed(days))


def bar_gaps(raw_bars: DataFrame) -> DataFrame:
    """Return the ranges of missing market days between each ticker's consecutive clean bars.

    ``rejected_days`` counts the missing days for which a bar was received but rejected.
    """
    received_days = checkpointed(
        dedup_bars(raw_bars).select(
            *DAY_KEY, bar_rejection_reason().isNull().alias("clean")
        )
    )
    date = F.col("date")
    clean_date = F.when(F.col("clean"), F.col("date"))
    gap_candidates = received_days.withColumns(
        {
            "gap_after": F.max(clean_date).over(expanding_window(ticker_window())),
            "last_clean": F.max(clean_date).over(Window.partitionBy("ticker")),
            "next_date": F.lead("date").over(ticker_window()),
        }
    ).filter(F.col("gap_after").isNotNull() & (date < F.col("last_clean")))
    # Expand each received date into the dates before the next one, including itself if rejected.
    first_missing = F.date_add(date, F.col("clean").cast("int"))
    missing_days = gap_candidates.select(
        "ticker",
        "gap_after",
        date.alias("sent_date"),
        F.explode(days_between(first_missing, F.date_sub("next_date", 1))).alias(
            "date"
        ),
    )
    return (
        missing_days.join(market_days(received_days.filter("clean")), "date")
        .groupBy("ticker", "gap_after")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").alias("missing_days"),
            F.count_if(date == F.col("sent_date")).alias("rejected_days"),
        )
        .drop("gap_after")
    )


def forward_fill_panel(bars: DataFrame, config: StrategyConfig = DEFAULTS) -> DataFrame:
    """Align all tickers to the market calendar, forward-filling close and volatility over gaps."""
    bars = checkpointed(bars.select(*DAY_KEY, "close"))
    volatility = rolling_volatility(F.col("ret_1d"), config.vol_lookback)
    valid_until = F.coalesce(
        F.date_sub(F.lead("date").over(ticker_window()), 1), F.col("date")
    )
    return (
        bars.withColumn("ret_1d", simple_return(F.col("close")))
        .withColumn("vol", volatility)
        .withColumns({"vol": forward_fill(F.col("vol")), "valid_until": valid_until})
        .withColumnRenamed("date", "bar_date")
        .withColumn(
            "date", F.explode(days_between(F.col("bar_date"), F.col("valid_until")))
        )
        .join(market_days(bars), "date")
        .withColumn("is_filled", F.col("bar_date") < F.col("date"))
        .select(*DAY_KEY, "bar_date", "close", "vol", "is_filled")
    )


def rebalance_days(
    panel: DataFrame, frequencies: tuple[str, ...] = REBALANCE_FREQUENCIES
) -> DataFrame:
    """Return the rebalance dates for each ticker and frequency, numbered chronologically."""
    matching_freqs = [
        F.when(is_rebalance_day(F.col("date"), freq), freq) for freq in frequencies
    ]
    window = Window.partitionBy("ticker", "freq").orderBy("date")
    return (
        panel.select(
            "ticker", F.explode(F.array(*matching_freqs)).alias("freq"), "date"
        )
        .filter(F.col("freq").isNotNull())
        .withColumn("rebalance_no", F.row_number().over(window))
    )


def skipped_rebalances(panel: DataFrame) -> DataFrame:
    """Return the Fridays in each ticker's history where a missing row skips the rebalance."""
    friday = F.when(is_rebalance_day(F.col("date"), "W-FRI"), F.col("date"))
    tickers = checkpointed(
        panel.groupBy("ticker").agg(
            F.next_day(F.date_sub(F.min("date"), 1), "Fri").alias("first_friday"),
            F.max("date").alias("last_date"),
            F.collect_list(friday).alias("traded"),
        )
    )
    earlier_rebalances = F.filter("traded", lambda day: day < F.col("date"))
    later_rebalances = F.filter("traded", lambda day: day > F.col("date"))
    scheduled = days_between(F.col("first_friday"), F.col("last_date"), step=7)
    open_days = market_days(tickers.select(F.explode("traded").alias("date")))
    return (
        tickers.withColumn("date", F.explode(F.array_except(scheduled, "traded")))
        .join(open_days.withColumn("market_open", F.lit(True)), "date", "left")
        .select(
            "ticker",
            F.col("date").alias("friday"),
            F.col("market_open").isNull().alias("market_closed"),
            F.array_max(earlier_rebalances).alias("previous_rebalance"),
            F.array_min(later_rebalances).alias("next_rebalance"),
        )
    )
