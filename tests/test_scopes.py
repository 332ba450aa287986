"""Test scope filtering, including predicate pushdown and partition pruning."""

import random
from datetime import date

import pytest
from tests.plans import explain_plan, nodes
from tests.rows import table, collect_sorted_tuples, weekdays
from tickloom import schemas
from tickloom.operators.cleaning import clean_scoped_news
from tickloom.operators.scopes import Scopes, filter_by_scopes
from tickloom.plans.strategy import Strategy
from tickloom.sources.inputs import Inputs

DAYS = weekdays(30)
YEAR_RANGE = date(2022, 1, 1), date(2022, 12, 31)


@pytest.fixture(params=["listed", "too many to list"])
def any_size(request, monkeypatch):
    if request.param != "listed":
        monkeypatch.setattr("tickloom.operators.scopes.MAX_LISTED_SCOPES", 0)


def pushed(scan: str) -> str:
    return next(line for line in scan.splitlines() if line.startswith("PushedFilters"))


def test_scope_bounds_are_inclusive(spark):
    bars = table(spark, schemas.BARS, [("T", day) for day in DAYS[:4]])
    scopes = table(
        spark, schemas.RUN_SCOPES, [("T", DAYS[1], DAYS[2]), ("t", DAYS[0], DAYS[3])]
    )
    assert collect_sorted_tuples(filter_by_scopes(bars, scopes), "date") == [
        (DAYS[1],),
        (DAYS[2],),
    ]


@pytest.mark.parametrize("n_scopes", [0, 6, 60])
def test_scope_filters_match_python_reference(spark, any_size, n_scopes):
    rng = random.Random(n_scopes)
    tickers = ["", " A", "A", "a", "A.B", "o'x", "Ü", "😀", "￿", *map(str, range(20))]
    bounds = [*DAYS, date.min, date.max, None]
    scopes = [
        (rng.choice([*tickers, None]), *rng.choices(bounds, k=2))
        for _ in range(n_scopes)
    ]
    rows = [(ticker, day) for ticker in tickers for day in [*DAYS, DAYS[3]]]
    bars = table(spark, schemas.BARS.toNullable(), [*rows, (None, DAYS[0])])
    scope_filter = Scopes(table(spark, schemas.RUN_SCOPES.toNullable(), scopes))

    def in_scope(ticker, day):
        return any(
            symbol == ticker and start and end and start <= day <= end
            for symbol, start, end in scopes
        )

    scoped_tickers = {ticker for ticker, *_ in scopes}
    assert collect_sorted_tuples(
        scope_filter.days_of(bars), "ticker", "date"
    ) == sorted(r for r in rows if in_scope(*r))
    assert collect_sorted_tuples(scope_filter.tickers_of(bars), "ticker") == sorted(
        r[:1] for r in rows if r[0] in scoped_tickers
    )


def test_pushes_ticker_filter_to_both_scans_and_date_filter_to_bars(large, sample_dir):
    inputs = Inputs(large, sample_dir)
    scopes = table(large, schemas.RUN_SCOPES, [("T", *YEAR_RANGE), ("U", *YEAR_RANGE)])
    plan = explain_plan(
        Strategy(inputs.raw_bars(), inputs.raw_news(), None, scopes=scopes).metrics()
    )
    bar_filters, news_filters = map(pushed, nodes(plan, "Scan parquet"))
    assert "In(ticker, [T,U])" in bar_filters and "In(ticker, [T,U])" in news_filters
    assert (
        "GreaterThanOrEqual(date,2022-01-01), LessThanOrEqual(date,2022-12-31)"
        in bar_filters
    )
    assert "LeftSemi" not in plan


def test_large_scope_set_still_pushes_down_range_filters(large, sample_dir):
    scopes = table(
        large, schemas.RUN_SCOPES, [(f"M{n:04}", *YEAR_RANGE) for n in range(1_500)]
    )
    plan = explain_plan(filter_by_scopes(Inputs(large, sample_dir).raw_bars(), scopes))
    (filters,) = map(pushed, nodes(plan, "Scan parquet"))
    assert (
        "GreaterThanOrEqual(ticker,M0000)" in filters
        and "LessThanOrEqual(ticker,M1499)" in filters
    )
    assert "LessThanOrEqual(date,2022-12-31)" in filters and "LeftSemi" in plan


def test_scope_broadcast_uses_row_count_not_size_estimate(
    large, sample_dir, monkeypatch
):
    scopes = table(
        large, schemas.RUN_SCOPES, [(f"M{n:04}", *YEAR_RANGE) for n in range(1_500)]
    )
    bars = Inputs(large, sample_dir).raw_bars()
    for limit, shuffles in [(1_500, 0), (1_499, 2)]:
        monkeypatch.setattr("tickloom.runtime.MAX_BROADCAST_ROWS", limit)
        scope_filter = Scopes(scopes)
        for apply_filter in (scope_filter.days_of, scope_filter.tickers_of):
            assert len(nodes(explain_plan(apply_filter(bars)), "Exchange")) == shuffles


def test_out_of_scope_download_partitions_are_pruned(spark, any_size, tmp_path):
    # The second file has an invalid name, so the job fails if its partition is read.
    for name in ("ticker=T/1.json", "ticker=U/misnamed.json"):
        (tmp_path / "bar_responses" / name).parent.mkdir(parents=True)
        (tmp_path / "bar_responses" / name).write_text("{}")
    scope_filter = Scopes(table(spark, schemas.RUN_SCOPES, [("T", *YEAR_RANGE)]))
    downloads = scope_filter.tickers_of(Inputs(spark, str(tmp_path)).bar_responses())
    assert collect_sorted_tuples(downloads) == [(1, "T", "{}")]
    assert "PartitionFilters: [isnotnull(ticker" in explain_plan(downloads)


def test_news_is_deduplicated_before_scope_date_filter(spark, any_size):
    duplicates = [
        (seq, "T", "a", f"{day}T12:00:00Z") for seq, day in enumerate(DAYS[:2])
    ]
    news = table(
        spark, schemas.RAW_NEWS, [*duplicates, (2, "T", "b", duplicates[1][3])]
    )
    scopes = table(spark, schemas.RUN_SCOPES, [("T", DAYS[1], DAYS[1])])
    assert collect_sorted_tuples(clean_scoped_news(news, scopes), "id") == [("b",)]
