"""Permutation test of each account's market timing skill.

Circularly shifting an account's weights against its instrument's returns preserves exposure and
holding periods, and removes only the timing. Every shift is evaluated, so the test is exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import EPSILON, TRADING_DAYS
from tickloom.functions.windows import ticker_window
from tickloom.operators.series import Series, running_min, running_sum
from tickloom.runtime import broadcast_if_small, checkpointed

SHARPE_TOLERANCE = 1e-9
"""A shifted Sharpe ratio at most this far below the observed one counts as a tie."""

_RESULT_COLUMNS = ("gross_sharpe", "luck_sharpe", "p_value")
# Below this ratio of variance to mean square, catastrophic cancellation loses too much precision.
_CANCELLATION_THRESHOLD = 1e-3


def timing_skill_test(ledger: DataFrame, min_days: int = 60) -> DataFrame:
    """Test timing skill, before costs, for accounts with at least ``min_days`` rows after the first.

    ``luck_sharpe`` is the mean Sharpe ratio over all circular shifts, and ``p_value`` is the
    fraction of shifts that match or exceed the observed ``gross_sharpe``. The ledger must have one
    row per ticker and date.
    """

    def run_permutation_test(weights: pa.Array, returns: pa.Array) -> pa.Array:
        results = []
        for weight_list, return_list in zip(weights, returns, strict=True):
            sharpes = rotated_sharpes(
                weight_list.values.to_numpy(), return_list.values.to_numpy()
            )
            at_least_observed = sharpes >= sharpes[0] - SHARPE_TOLERANCE
            results.append((sharpes[0], sharpes.mean(), at_least_observed.mean()))
        return pa.array(
            results, pa.struct(dict.fromkeys(_RESULT_COLUMNS, pa.float64()))
        )

    test_udf = F.arrow_udf(
        run_permutation_test, ", ".join(f"{name} double" for name in _RESULT_COLUMNS)
    )
    days = F.sort_array(F.collect_list(F.struct("date", "held", "ret_1d"))).alias(
        "days"
    )
    accounts = (
        ledger.withColumn("held", F.lag("position_weight").over(ticker_window()))
        .dropna(subset="held")
        .groupBy("ticker")
        .agg(F.count("*").alias("n_days"), days)
        .filter(F.col("n_days") >= max(min_days, 2))
        .withColumn("test", test_udf("days.held", "days.ret_1d"))
    )
    return with_q_values(checkpointed(accounts.select("ticker", "n_days", "test.*")))


def rotated_sharpes(weights: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Return the Sharpe ratio for each circular shift ``k``, using weights from ``k`` days later."""
    n = len(returns)
    wrapped_weights = np.concatenate([weights, weights[:-1]])
    means = np.correlate(wrapped_weights, returns) / n
    sum_squares = np.correlate(wrapped_weights**2, returns**2)
    sum_sq_dev = sum_squares - n * means**2
    for shift in np.flatnonzero(sum_sq_dev < _CANCELLATION_THRESHOLD * sum_squares):
        sum_sq_dev[shift] = n * np.var(wrapped_weights[shift : shift + n] * returns)
    stddevs = np.sqrt(sum_sq_dev / (n - 1))
    daily_sharpes = np.divide(means, stddevs, out=np.zeros(n), where=stddevs >= EPSILON)
    return math.sqrt(TRADING_DAYS) * daily_sharpes


def with_q_values(df: DataFrame) -> DataFrame:
    """Add ``q_value``, the FDR-adjusted ``p_value`` (Benjamini and Hochberg, 1995).

    Only distinct p-values are sorted, and they are split into segments if there are many.
    """
    p_value = F.col("p_value")
    series = Series(("family",), ("negated",))
    p_counts = (
        df.groupBy(p_value)
        .count()
        .withColumns({"family": F.lit(0), "negated": -p_value})
    )
    cum_count = running_sum(F.col("count"))
    ranked = series.accumulate(
        series.split(p_counts), above=cum_count.before(), tests=cum_count.overall()
    )
    adjusted_p = p_value * F.col("tests") / (F.col("tests") - F.zeroifnull("above"))
    q_values = series.accumulate(
        ranked, q_value=running_min(F.greatest(adjusted_p, p_value))
    )
    q_values = broadcast_if_small(checkpointed(q_values.select("p_value", "q_value")))
    return df.join(q_values, "p_value").select(*df.columns, "q_value")
