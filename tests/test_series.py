"""Test cumulative aggregates and rolling statistics on unsplit and segmented series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.rows import table, values, weekdays
from tickloom.operators.rolling import TICKER_HISTORY, with_rolling_zscore
from tickloom.operators.series import (
    SEGMENT,
    Series,
    is_in_split_series,
    has_split_series,
    running_last,
    running_count,
    running_max,
    running_product,
)


def make_history(spark, samples):
    """Build ticker T's history (NaN as null), plus a ticker U that must not affect T's results."""
    days = weekdays(len(samples))
    rows = [
        ("T", day, None if np.isnan(x) else x)
        for day, x in zip(days, samples, strict=True)
    ]
    return table(
        spark, "ticker string, date date, x double", [*rows, ("U", days[0], 1e9)]
    )


def collect_column(df, column):
    return np.array(
        values(df.where(F.col("ticker") == "T"), column, "date"), dtype=float
    )


def reference_zscores(samples, length):
    scores = np.full(len(samples), np.nan)
    for end in range(length, len(samples) + 1):
        window = samples[end - length : end]
        zscore = (window[-1] - window.mean()) / (window.std(ddof=1) + 1e-12)
        scores[end - 1] = 0.0 if window.min() == window.max() else zscore
    return scores


@pytest.fixture(params=["whole", "split"])
def prepare(request, short_segments):
    return lambda series, df: series.split(df) if request.param == "split" else df


def test_short_series_are_not_split(spark, short_segments):
    assert not has_split_series(
        TICKER_HISTORY.split(make_history(spark, np.ones(short_segments)))
    )


def test_only_long_series_are_split_and_segments_respect_size_limit(
    spark, short_segments
):
    df = TICKER_HISTORY.split(make_history(spark, np.ones(500)))
    assert max(values(df.groupBy("ticker", SEGMENT).count(), "count")) <= short_segments
    assert values(df.where(~is_in_split_series()), "ticker") == ["U"]


def test_cumulative_aggregates_match_pandas(spark, prepare):
    samples = pd.Series(np.random.default_rng(1).uniform(-1.5, 1.5, 200))
    samples[:3] = samples[60:150] = np.nan
    x = F.col("x")
    df = TICKER_HISTORY.accumulate(
        prepare(TICKER_HISTORY, make_history(spark, samples)),
        place=running_count(),
        product=running_product(x),
        previous=running_last(x).before(),
        highest=running_max(x).overall(),
    ).cache()
    np.testing.assert_array_equal(collect_column(df, "place"), np.arange(1, 201))
    np.testing.assert_allclose(
        collect_column(df, "product"), samples.cumprod().ffill(), rtol=1e-12
    )
    np.testing.assert_array_equal(
        collect_column(df, "previous"), samples.ffill().shift()
    )
    np.testing.assert_array_equal(collect_column(df, "highest"), samples.max())


def test_ties_get_average_rank_across_segments(spark, prepare):
    samples = np.random.default_rng(2).choice([0.0] * 6 + [-0.0, -1.0, 2.0, 3.0], 200)
    by_value = Series(("ticker",), ("x", "date"))
    ranked = by_value.with_average_rank(
        prepare(by_value, make_history(spark, samples)), "rank"
    )
    np.testing.assert_array_equal(
        collect_column(ranked, "rank"), pd.Series(samples).rank()
    )


@pytest.mark.parametrize("length", [2, 7, 60])
def test_zscores_handle_outliers_nulls_and_constant_windows(spark, prepare, length):
    samples = np.random.default_rng(3).normal(0, 1e-4, 400)
    samples[10], samples[100], samples[200:333] = 1e8, np.nan, 1 / 3
    df = with_rolling_zscore(
        prepare(TICKER_HISTORY, make_history(spark, samples)), length, z=F.col("x")
    )
    scores = collect_column(df, "z")
    np.testing.assert_allclose(
        scores, reference_zscores(samples, length), rtol=0, atol=1e-11
    )
    assert not scores[200 + length - 1 : 333].any()
