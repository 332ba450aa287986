"""The market panel, and the feature store that adds news sentiment to it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions import market
from tickloom.runtime import spread
from tickloom.schemas import DAY_KEY

_SENTIMENT_COLUMNS = ["sent_mean", "sent_sum", "sent_count"]


def returns_panel(bars: DataFrame, config: StrategyConfig = DEFAULTS) -> DataFrame:
    """Add return, volatility and liquidity features to clean bars.

    A ticker's first bar has no return and is dropped, but still counts toward the volume averages.
    Column names such as ``vol_21d`` are fixed regardless of the configured lookbacks.
    """
    close, volume = F.col("close"), F.col("volume")
    returns = {
        "ret_1d": market.simple_return(close),
        "logret_1d": market.log_return(close),
        "fwd_ret_5d": market.forward_return(close, config.forward_horizon),
        "dollar_volume": market.dollar_volume(close, volume),
    }
    statistics = {
        "adv_shares_20d": market.adv_shares(volume, config.volume_lookback),
        "adv_dollars_20d": market.adv_dollars(
            F.col("dollar_volume"), config.volume_lookback
        ),
        "vol_21d": market.rolling_volatility(F.col("ret_1d"), config.vol_lookback),
        "hl_range": market.hl_range(F.col("high"), F.col("low"), close),
    }
    return (
        bars.withColumns(returns)
        .withColumns(statistics)
        .filter(F.col("ret_1d").isNotNull())
    )


def feature_store(panel: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Left-join same-day sentiment onto the panel, filling days without news with 0."""
    # Use a sort-merge join: both sides are about the same size, whatever the planner estimates.
    sentiment_df = daily_sentiment.select(*schemas.DAILY_SENTIMENT.names).hint("merge")
    return panel.join(sentiment_df, DAY_KEY, "left").fillna(0, _SENTIMENT_COLUMNS)


def merge_sentiment(
    panel: DataFrame, daily_sentiment: DataFrame, spread_out: bool = False
) -> DataFrame:
    """Compute ``feature_store`` without a shuffle for tables bucketed by ticker.

    A join on ticker and date would repartition them. Instead they are unioned and sorted so that
    each day's sentiment immediately precedes its bar. For other tables, pass ``spread_out`` to
    repartition once by ticker; downstream windows reuse that partitioning.
    """
    news = daily_sentiment.select(
        *DAY_KEY, F.struct("date", *_SENTIMENT_COLUMNS).alias("_news")
    )
    # A union preserves bucketing only if its key is a new column rather than each table's own.
    panel_df, news = (df.withColumnRenamed("ticker", "_ticker") for df in (panel, news))
    is_bar = F.col("_news").isNull()
    prev_news = F.lag("_news").over(
        Window.partitionBy("_ticker").orderBy("date", is_bar)
    )
    unioned = panel_df.unionByName(news, allowMissingColumns=True)
    lagged = (spread(unioned, "_ticker") if spread_out else unioned).withColumn(
        "_before", prev_news
    )
    same_day_news = F.when(F.col("_before.date") == F.col("date"), F.col("_before"))
    sentiment_cols = [same_day_news[name].alias(name) for name in _SENTIMENT_COLUMNS]
    bars = lagged.filter(is_bar).withColumnRenamed("_ticker", "ticker")
    return bars.select(*panel.columns, *sentiment_cols).fillna(0, _SENTIMENT_COLUMNS)
