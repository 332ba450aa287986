"""Approximate queries stay within their error bounds of the exact answers."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql
from tests.rows import table, collect_sorted_tuples, weekdays
from tickloom.analytics.similarity import approx_similar_tickers
from tickloom.analytics.uncertainty import sharpe_confidence_interval
from tickloom.operators.ledger import get_account_series
from tickloom.operators.series import MAX_ROWS_SETTING
from tickloom.queries import backtests, fits, load_sql, quality


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    panel = run_sql(load_sql("returns_panel"), data_dir).to_pandas(date_as_object=False)
    estimates = collect_sorted_tuples(quality.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == panel.date.dt.year.nunique() * 4 * 7
    for year, feature, percent, count, estimate in estimates:
        sorted_values = np.sort(panel.loc[panel.date.dt.year == year, feature].dropna())
        min_rank = max(math.floor(count * (percent / 100 - 0.001)) - 1, 1)
        max_rank = min(math.ceil(count * (percent / 100 + 0.001)) + 1, count)
        assert (
            count == len(sorted_values)
            and sorted_values[min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-9
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    news = run_sql(
        "SELECT ticker, nullif(id, '') AS id, loaded_at FROM raw_news", data_dir
    )
    news = news.to_pandas()
    load_times = news.loaded_at.dt.tz_convert("UTC").dt
    groupings = [
        news.groupby(load_times.strftime(fmt)) for fmt in ("%Y-%m", "%Y", "all")
    ]
    groups = {period: rows for grouped in groupings for period, rows in grouped}
    estimates = collect_sorted_tuples(quality.approx_news_coverage(spark, data_dir))
    assert [period for period, *_ in estimates] == sorted(groups)
    for period, count, article_count, ticker_count in estimates:
        assert count == len(groups[period])
        assert article_count == pytest.approx(
            groups[period].id.nunique(), rel=0.05, abs=2
        )
        assert ticker_count == pytest.approx(
            groups[period].ticker.nunique(), rel=0.05, abs=2
        )


def assert_similar_pairs_match(actual_df, panel):
    returns = panel.pivot(index="ticker", columns="date", values="logret_1d")
    returns = returns[(returns.count(axis=1) >= 60) & (returns.abs().sum(axis=1) > 0)]
    vectors = returns.fillna(0).to_numpy()
    has_row = returns.notna().to_numpy(int)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(vectors @ vectors.T, 1)
    shared_days = has_row @ has_row.T
    expected = {
        (returns.index[a], returns.index[b]): (cosines[a, b], shared_days[a, b])
        for a, b in np.argwhere(cosines >= 0.8)
    }
    pairs = collect_sorted_tuples(actual_df)
    assert len({pair[:2] for pair in pairs}) == len(pairs) >= 0.98 * len(expected) > 0
    for pair in pairs:
        assert pair[2:] == pytest.approx(expected[pair[:2]], abs=1e-12)


def test_similar_tickers_on_sample_data(spark, sample_dir):
    panel = run_sql(load_sql("returns_panel"), sample_dir).to_pandas()
    assert_similar_pairs_match(fits.approx_similar_tickers(spark, sample_dir), panel)


@pytest.mark.parametrize(("crowd", "tile_size"), [(20, 6), (300, 64)])
def test_similar_tickers_with_identical_and_near_threshold_returns(
    spark, crowd, tile_size
):
    rng = np.random.default_rng(5)
    identical_returns = np.tile(rng.normal(size=90), (crowd, 1))
    correlated_returns = rng.normal(size=90) + 0.5 * rng.normal(size=(39, 90))
    matrix = np.vstack([identical_returns, correlated_returns, np.zeros(90)])
    rows = [
        (f"T{index}", day, value)
        for index, returns in enumerate(matrix)
        for day, value in zip(weekdays(90), returns, strict=True)
    ]
    panel = table(spark, "ticker string, date date, logret_1d double", rows)
    actual_df = approx_similar_tickers(panel, tile_size=tile_size)
    assert_similar_pairs_match(actual_df, pd.DataFrame(rows, columns=panel.columns))


def assert_interval_is_plausible(returns, low, high):
    resamples = np.random.default_rng(6).choice(returns, (5_000, len(returns)))
    stddev = resamples.std(axis=1, ddof=1)
    sharpes = (
        math.sqrt(252)
        * resamples.mean(axis=1)
        / np.where(stddev < 1e-12, np.inf, stddev)
    )
    bounds = np.percentile(sharpes, [2, 8, 92, 98])
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_sharpe_intervals_match_larger_bootstrap_and_are_deterministic(spark, data_dir):
    ledger = (
        run_sql(load_sql("position_ledger"), data_dir).to_pandas().groupby("ticker")
    )
    metrics = (
        run_sql(load_sql("performance_metrics"), data_dir)
        .to_pandas()
        .set_index("ticker")
    )
    intervals = collect_sorted_tuples(
        backtests.sharpe_confidence_interval(spark, data_dir)
    )
    assert [ticker for ticker, *_ in intervals] == sorted(
        metrics.index[metrics.n_days >= 60]
    )
    for ticker, count, sharpe, low, high in intervals:
        assert [count, sharpe] == pytest.approx(
            list(metrics.loc[ticker, ["n_days", "sharpe"]])
        )
        assert_interval_is_plausible(
            ledger.get_group(ticker).strategy_ret_1d, low, high
        )
    assert (
        collect_sorted_tuples(backtests.sharpe_confidence_interval(spark, data_dir))
        == intervals
    )


def test_multi_block_sharpe_interval_is_independent_of_segmentation(spark):
    # Add drift to the returns so that no single block is representative of the account.
    returns = np.random.default_rng(7).standard_t(5, 3_000) / 100 + np.linspace(
        -0.03, 0.04, 3_000
    )
    rows = [
        ("T", day, value) for day, value in zip(weekdays(3_000), returns, strict=True)
    ]
    intervals = []
    for max_rows in (500, 5_000):
        session = spark.newSession()
        session.conf.set(MAX_ROWS_SETTING, str(max_rows))
        ledger = table(
            session, "ticker string, date date, strategy_ret_1d double", rows
        )
        segmented_ledger = get_account_series(ledger).split(ledger)
        intervals += collect_sorted_tuples(
            sharpe_confidence_interval(segmented_ledger, block_rows=428)
        )
    (_, count, _, low, high), unsegmented_interval = intervals
    assert count == len(returns) and intervals[0] == pytest.approx(
        unsegmented_interval, abs=1e-12
    )
    assert_interval_is_plausible(returns, low, high)
