"""Stock split detection and back-adjustment of clean bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.functions.windows import ticker_window

MIN_SPLIT_JUMP = 1.8
"""Minimum factor by which the close must change between bars to be a split candidate."""

# Round the jump so that floating-point error cannot affect the threshold comparison.
_JUMP_DECIMALS = 9


def with_split_ratio(bars: DataFrame, min_jump: float = MIN_SPLIT_JUMP) -> DataFrame:
    """Add ``split_ratio``, the number of new shares per old share; 1 on bars without a split.

    A split is a jump in the close with volume moving the opposite way, regardless of the time since
    the previous bar. Its ratio is the nearest integer, or the reciprocal of that if the close rose.
    """
    if not min_jump >= 1.5:
        raise InvalidConfig(
            f"a jump of {min_jump} would round to a split of one for one"
        )
    close, volume = F.col("close"), F.col("volume")
    prev_close = F.col("_last.close")
    prev_volume = F.col("_last.volume")
    jump = F.round(
        F.greatest(close, prev_close) / F.least(close, prev_close), _JUMP_DECIMALS
    )
    split_factor = F.when(jump >= min_jump, F.round(jump))
    ratio = F.coalesce(
        F.when((close < prev_close) & (volume > prev_volume), split_factor),
        F.when((close > prev_close) & (volume < prev_volume), 1 / split_factor),
        F.lit(1.0),
    )
    lagged_df = bars.withColumn(
        "_last", F.lag(F.struct(close, volume)).over(ticker_window())
    )
    return lagged_df.withColumn("split_ratio", ratio).drop("_last")


def adjust_for_splits(bars: DataFrame, min_jump: float = MIN_SPLIT_JUMP) -> DataFrame:
    """Divide prices and multiply volume by ``adjustment``, the product of all later split ratios.

    Dollar volume is preserved, and returns change only on split bars.
    """
    desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    factor = F.product("split_ratio").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = with_split_ratio(bars, min_jump).withColumn(
        "adjustment", F.ifnull(factor, F.lit(1.0))
    )
    prices = {
        name: F.col(name) / F.col("adjustment")
        for name in ("open", "high", "low", "close")
    }
    return df.withColumns(prices | {"volume": F.col("volume") * F.col("adjustment")})
