"""Numeric helpers with consistent null and NaN handling."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-12
"""Guards against division by zero; standard deviations below this are treated as zero."""

TRADING_DAYS = 252
"""Number of trading days (daily bars) per year."""

_SCAN_CHUNK = 64


def is_number(value: Column) -> Column:
    """Return whether ``value`` is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to ``[low, high]``, returning null for null or NaN input.

    ``greatest`` skips nulls but propagates NaN, so nulls are converted to NaN first. Unlike a CASE
    expression, this references ``value`` only once; Spark evaluates a window once per reference.
    """
    lower_clipped = F.greatest(F.coalesce(value, F.lit(math.nan)), F.lit(low))
    return F.nanvl(-F.greatest(-lower_clipped, -F.lit(high)), F.lit(None))


def annualised(daily: Column) -> Column:
    """Annualise a daily standard deviation or a daily mean-to-standard-deviation ratio."""
    return daily * math.sqrt(TRADING_DAYS)


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation as an aggregate, or null if either column is constant.

    The two columns must be null on the same rows.
    """
    left_sd = F.stddev_samp(left)
    right_sd = F.stddev_samp(right)
    corr = F.try_divide(F.covar_samp(left, right), left_sd * right_sd)
    return F.when((left_sd >= EPSILON) & (right_sd >= EPSILON), clip(corr, -1.0, 1.0))


def scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``step`` over an array and return the state after each element.

    Appending to an array copies it, so states are accumulated in small chunks and flattened once.
    """

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), value)))

    def append_chunk(chunks: Column, offset: Column) -> Column:
        last_state = F.slice(F.element_at(chunks, -1), -1, 1)
        states = F.aggregate(
            F.slice(values, offset, _SCAN_CHUNK), last_state, append_state
        )
        return F.concat(chunks, F.array(F.slice(states, 2, _SCAN_CHUNK)))

    offsets = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK)
    )
    chunks = F.aggregate(offsets, F.array(F.array(initial)), append_chunk)
    return F.slice(F.flatten(chunks), 2, F.size(values))
