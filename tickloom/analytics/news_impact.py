"""Point-in-time news sentiment and event studies of returns around news."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.calendar import first_close_date
from tickloom.functions.windows import ticker_window, expanding_window
from tickloom.schemas import DAY_KEY

EVENT_SCORE_THRESHOLD = 2
"""Minimum absolute value of a day's summed sentiment scores for it to count as a news event."""


def next_session_sentiment(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Add to each clean bar the sentiment of the articles first available at its close.

    Unlike ``feature_store``, this avoids look-ahead bias from after-close news and keeps
    weekend news. ``moved_count`` counts articles whose UTC publication date is not the bar's date.

    This is an as-of join. Articles are pre-aggregated by the next market close, which limits each
    ticker to one row per date. Each bar then gets the totals accumulated since the previous bar.
    """
    session_date = first_close_date(F.col("published_utc")).alias("date")
    sentiment_by_close = (
        scored_news.select(
            "ticker", "sentiment_score", F.col("date").alias("day"), session_date
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("sentiment_score").alias("sent_sum"),
            F.count("*").alias("sent_count"),
            F.count_if(F.col("day") == F.col("date")).alias("unmoved"),
        )
    )
    sum_cols = ["sent_sum", "sent_count"]
    running_totals = {
        name: F.sum(name).over(expanding_window(ticker_window())) for name in sum_cols
    }
    since_last_bar = {
        name: F.col(name) - F.lag(name, 1, 0).over(ticker_window()) for name in sum_cols
    }
    return (
        bars.withColumn("has_bar", F.lit(True))
        .join(sentiment_by_close, DAY_KEY, "full")
        .fillna(0, [*sum_cols, "unmoved"])
        .withColumns(running_totals)
        .filter("has_bar")
        .withColumns(since_last_bar)
        .select(
            *bars.columns,
            F.zeroifnull(F.try_divide("sent_sum", "sent_count")).alias("sent_mean"),
            *sum_cols,
            (F.col("sent_count") - F.col("unmoved")).alias("moved_count"),
        )
    )


def news_event_study(
    features: DataFrame, rows_before: int = 5, rows_after: int = 10
) -> DataFrame:
    """Compute mean raw and excess returns at each row offset around news events.

    Excess returns are relative to the market mean on the same date.
    """
    polarity = F.when(F.col("sent_sum") >= EVENT_SCORE_THRESHOLD, "positive").when(
        F.col("sent_sum") <= -EVENT_SCORE_THRESHOLD, "negative"
    )
    event_groups = [
        F.struct(
            F.lag("tone", offset).over(ticker_window()).alias("tone"),
            F.lit(offset).alias("offset"),
        )
        for offset in range(-rows_before, rows_after + 1)
    ]
    # Add every row to a market group too, so the same aggregation yields the daily market mean.
    market_group = F.struct(F.lit("market").alias("tone"), F.lit(0).alias("offset"))
    daily_totals = (
        features.select(*DAY_KEY, "ret_1d", polarity.alias("tone"))
        .select("date", "ret_1d", F.array(market_group, *event_groups).alias("roles"))
        .select("date", "ret_1d", F.inline("roles"))
        .filter(F.col("tone").isNotNull())
        .groupBy("date", "tone", "offset")
        .agg(F.count("*").alias("rows"), F.sum("ret_1d").alias("total"))
    )
    is_market = F.col("tone") == "market"
    market_mean = F.max(F.when(is_market, F.col("total") / F.col("rows")))
    excess = F.col("total") - F.col("rows") * market_mean.over(
        Window.partitionBy("date")
    )
    return (
        daily_totals.withColumn("excess", excess)
        .filter(~is_market)
        .groupBy("tone", F.col("offset").alias("row_offset"))
        .agg(
            F.sum("rows").alias("n_events"),
            (F.sum("total") / F.sum("rows")).alias("mean_return"),
            (F.sum("excess") / F.sum("rows")).alias("mean_excess"),
        )
    )
