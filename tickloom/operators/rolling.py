"""Rolling means and standard deviations whose cost is independent of the window size.

Spark recomputes a sliding frame from scratch for every row. This module instead splits a series
into window-sized blocks. Any window is then a prefix of one block plus a suffix of the previous
block, both of which are running aggregates, and Chan's formula merges the two. Unlike differences
of running sums, this loses no precision to values that have left the window.
"""

import math
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import EPSILON
from tickloom.functions.windows import expanding_window
from tickloom.operators.series import (
    Series,
    has_split_series,
    get_max_series_rows,
    running_count,
)

TICKER_HISTORY = Series(("ticker",), ("date",))

Statistic = Callable[[Column, Column, Column], Column]
"""A function of a row's value, the rolling mean and the rolling sample standard deviation."""


def with_rolling_statistic(
    rows: DataFrame,
    series: Series,
    lookback: int | Column,
    statistic: Statistic,
    **values: Column,
) -> DataFrame:
    """Add a column per keyword with ``statistic`` over the last ``lookback`` values.

    The window includes the current row, and the result is null unless all its values are present.
    The standard deviation is exactly 0 if they are all equal. If ``lookback`` is a column, it must
    be constant within a series.
    """
    # Replace nulls with NaN so that missing values propagate through the aggregates.
    filled = rows.withColumns(
        {name: F.coalesce(x, F.lit(math.nan)) for name, x in values.items()}
    )
    numbered = series.accumulate(filled, _place=running_count())
    blocks_df = numbered.withColumn("_block", F.ceil(F.col("_place") / lookback))
    if has_split_series(rows):
        # Process a long series in overlapping chunks, each with a copy of the preceding block.
        chunk_size = F.ceil(get_max_series_rows(rows) / F.lit(lookback))
        chunk, overlap_chunk = (
            F.floor((F.col("_block") + offset) / chunk_size) for offset in (0, 1)
        )
        chunks_df = blocks_df.withColumn(
            "_stretch", F.explode(F.sequence(chunk, overlap_chunk))
        )
        partials = _compute_partial_aggregates(
            chunks_df, (*series.keys, "_stretch"), lookback, list(values)
        )
        partials = partials.filter(F.col("_stretch") == chunk)
    else:
        partials = _compute_partial_aggregates(
            blocks_df, series.keys, lookback, list(values)
        )
    results = [
        _merge_partial_aggregates(name, lookback, statistic).alias(name)
        for name in values
    ]
    return partials.select(*rows.columns, *results)


def with_rolling_zscore(rows: DataFrame, lookback: int, **values: Column) -> DataFrame:
    """Add a column per keyword with the value's rolling z-score within its ticker.

    The score is null unless all ``lookback`` values exist, and exactly 0 if they are all equal.
    """
    return with_rolling_statistic(rows, TICKER_HISTORY, lookback, zscore, **values)


def zscore(value: Column, mean: Column, deviation: Column) -> Column:
    """Compute a z-score; the ``Statistic`` used by ``with_rolling_zscore``."""
    return F.when(deviation == 0, 0.0).otherwise((value - mean) / (deviation + EPSILON))


def _compute_partial_aggregates(
    rows: DataFrame, keys: Sequence[str], lookback: int | Column, names: Sequence[str]
) -> DataFrame:
    """Compute the moments of each window's current-block prefix and previous-block suffix."""
    by_block = Window.partitionBy(*keys, "_block")
    suffix_window = by_block.orderBy(F.desc("_place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = expanding_window(by_block.orderBy("_place"))
    if isinstance(lookback, Column):
        # A lag offset must be constant, so partition by position within the block and lag by 1.
        window, offset = (
            Window.partitionBy(*keys, F.col("_place") % lookback).orderBy("_block"),
            1,
        )
    else:
        window, offset = Window.partitionBy(*keys).orderBy("_block", "_place"), lookback

    moments = {f"mean_{name}": F.avg(name) for name in names}
    moments |= {f"variance_{name}": F.var_pop(name) for name in names}
    # The block suffix from `lookback` rows earlier is the older part of this row's window.
    lagged_cols = {
        f"_old_{name}": F.lag(f"_rest_{name}", offset).over(window) for name in moments
    }
    weight = F.col("_old_share")
    deltas = {
        f"_gap_{moment}": F.when(weight == 0, 0.0).otherwise(
            F.expr(f"_old_{moment} - _{moment}")
        )
        for moment in moments
    }
    return (
        rows.withColumns(
            {f"_rest_{name}": agg.over(suffix_window) for name, agg in moments.items()}
        )
        .withColumns(
            {f"_{name}": agg.over(prefix_window) for name, agg in moments.items()}
        )
        .withColumns(
            lagged_cols | {"_old_share": F.pmod(-F.col("_place"), lookback) / lookback}
        )
        .withColumns(deltas)
    )


def _merge_partial_aggregates(
    name: str, lookback: int | Column, statistic: Statistic
) -> Column:
    value = F.col(name)
    weight = F.col("_old_share")
    delta = F.col(f"_gap_mean_{name}")
    mean = F.col(f"_mean_{name}") + weight * delta
    # Equal values have a variance of exactly 0, but their means may differ by rounding error.
    is_rounding_error = F.abs(delta) <= F.abs(value) * (
        lookback * sys.float_info.epsilon
    )
    between_var = F.when(is_rounding_error, 0.0).otherwise((1 - weight) * delta * delta)
    variance = F.col(f"_variance_{name}") + weight * (
        F.col(f"_gap_variance_{name}") + between_var
    )
    deviation = F.sqrt(variance * (lookback / (lookback - 1)))
    return F.nanvl(statistic(value, mean, deviation), F.lit(None))
