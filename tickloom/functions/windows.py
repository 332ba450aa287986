"""Per-ticker window specs and rolling statistics.

These windows assume one row per ticker and date. Each partition grows by only about 250 rows a
year, so partitioning by ticker does not cause significant skew.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling(agg_func: Callable[[Column], Column], value: Column, length: int) -> Column:
    """Compute a per-ticker rolling sum, mean or stddev; null unless all ``length`` values exist."""
    # Propagating nulls as NaN is cheaper than counting the non-null values in each frame.
    frame = ticker_window().rowsBetween(1 - length, Window.currentRow)
    result = agg_func(F.coalesce(value, F.lit(math.nan))).over(frame)
    return F.when(
        F.row_number().over(ticker_window()) >= length, F.nanvl(result, F.lit(None))
    )


def forward_fill(value: Column, default: float = 0.0) -> Column:
    """Forward-fill ``value`` within each ticker, using ``default`` for leading nulls."""
    return F.coalesce(
        F.last(value, ignorenulls=True).over(expanding_window(ticker_window())),
        F.lit(default),
    )
