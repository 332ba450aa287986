"""Tests that incremental runs apply downloads, resume after interruption and are idempotent."""

import json
import math
from calendar import timegm

import pytest

from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.rows import FRIDAY, MONDAY, table, collect_sorted_tuples, weekdays
from tickloom import schemas
from tickloom.config import StrategyConfig
from tickloom.errors import JobStopped, MissingInput
from tickloom.plans.catch_up import IncrementalRun
from tickloom.plans.strategy import Strategy


def test_catch_up_resumes_after_interruption_and_is_idempotent(spark, tmp_path):
    # Synthetic feeds and downloads: a revised close, a truncated response and a duplicate article.
    bars = [
        (0, ticker, day, 1, 1, 1, 5, 1) for ticker in "TU" for day in (MONDAY, FRIDAY)
    ]
    news = [(7, "T", "a", f"{FRIDAY}T12:00:00Z")]
    revised_bar = {"t": 1000 * timegm(FRIDAY.timetuple()), **dict.fromkeys("ohlcv", 6)}
    duplicate_article = {"id": "a", "published_utc": f"{MONDAY}T12:00:00Z"}
    bar_responses = [
        (1, "T", json.dumps({"results": [revised_bar]})),
        (2, "U", '{"res'),
    ]
    downloads = (
        table(spark, schemas.BAR_RESPONSES, bar_responses),
        table(
            spark,
            schemas.NEWS_PAGES,
            [(1, "T", 1, json.dumps({"results": [duplicate_article]}))],
        ),
    )
    initial_run = IncrementalRun(spark, str(tmp_path), None)
    initial_run.begin(
        1, table(spark, schemas.RAW_BARS, bars), table(spark, schemas.RAW_NEWS, news)
    )

    switch_states = iter([True, False, False])
    run = IncrementalRun(
        spark,
        str(tmp_path),
        lambda texts: 1 / 0,
        kill_switch=lambda: next(switch_states),
    )
    with pytest.raises(JobStopped):
        run.catch_up(2, *downloads)
    assert (run.features.latest_load(), run.targets.latest_load()) == (2, 1)
    with pytest.raises(MissingInput, match="load 2 stopped midway"):
        run.catch_up(3, *downloads)
    for load_no in (2, 3):
        run.catch_up(load_no, *downloads)
        assert collect_sorted_tuples(
            run.ledger.read(), "ticker", "close", "load_no"
        ) == [("T", 6, 2), ("U", 5, 1)]
    assert collect_sorted_tuples(
        run.failed_downloads.changes(2), "ticker", "reason"
    ) == [("U", "unreadable")]


def test_incremental_load_writes_only_affected_days_and_matches_full_run(
    spark, tmp_path
):
    config = StrategyConfig(
        3, 3, 2, 4, volume_lookback=2, forward_horizon=2, min_adv_dollars=0
    )
    days, stub_classifier = weekdays(81), list

    def make_bar(ticker, day, shock=0):
        return ticker, days[day], 1, 1, 1, 50 + math.sin(day * len(ticker)) + shock, 9

    def make_article(day):
        return {
            "id": str(day),
            "published_utc": f"{days[day]}T12:00:00Z",
            "title": "positive",
        }

    def make_feeds(bars, news_days):
        news = [
            {"ingest_seq": day, "ticker": "TALKED OF", **make_article(day)}
            for day in news_days
        ]
        raw_bars = table(spark, schemas.RAW_BARS, [(0, *bar) for bar in bars.values()])
        return raw_bars, table(spark, schemas.RAW_NEWS, news)

    def make_bar_response(ticker, day, *ohlcv):
        record = {"t": 1000 * timegm(day.timetuple()), **dict(zip("ohlcv", ohlcv))}
        return ticker, json.dumps({"results": [record]})

    # Synthetic downloads: a new day per ticker, a revised close, and a late-arriving bar and article.
    stored_days = dict.fromkeys(["NEXT", "REVISED", "TALKED OF"], range(80))
    stored_days |= {
        "SUSPENDED": range(20),
        "GAP": [day for day in range(80) if day != 70],
    }
    history = {
        (ticker, day): make_bar(ticker, day)
        for ticker, indices in stored_days.items()
        for day in indices
    }
    updates = {(ticker, 80): make_bar(ticker, 80) for ticker in stored_days}
    updates |= {
        key: make_bar(*key, 1)
        for key in [("REVISED", 40), ("GAP", 70), ("N", 79), ("N", 80)]
    }
    bar_responses = [
        (i, *make_bar_response(*bar)) for i, bar in enumerate(updates.values())
    ]
    news_pages = [(1, "TALKED OF", 1, json.dumps({"results": [make_article(60)]}))]
    downloads = table(spark, schemas.BAR_RESPONSES, bar_responses), table(
        spark, schemas.NEWS_PAGES, news_pages
    )
    run = IncrementalRun(spark, str(tmp_path), stub_classifier, config)
    run.begin(1, *make_feeds(history, [58]))
    run.catch_up(2, *downloads)

    def count_written_rows(stage):
        return dict(collect_sorted_tuples(stage.changes(2).groupBy("ticker").count()))

    append_only = dict.fromkeys(["NEXT", "SUSPENDED", "N"], 1)
    assert count_written_rows(run.targets) == append_only | {
        "REVISED": 8 + 1,
        "TALKED OF": 9,
        "GAP": 9,
    }
    assert count_written_rows(run.ledger) == append_only | {
        "REVISED": 41,
        "TALKED OF": 21,
        "GAP": 11,
    }
    # One row for the new day and one for the earlier day whose forward return is backfilled.
    assert count_written_rows(run.features)["NEXT"] == 2
    full_run = Strategy(
        *make_feeds(history | updates, [58, 60]), stub_classifier, config
    )
    assert_same_rows(run.features.read().drop("load_no"), full_run.features())
    assert_same_rows(run.read_ledger(), full_run.ledger())
    assert_same_rows(
        run.metrics.read().drop("load_no"), full_run.metrics().drop("n_days")
    )


def test_restated_ledger_shuffles_only_changed_rows(large, tmp_path):
    run = IncrementalRun(large, str(tmp_path), None)
    days = weekdays(301)

    def make_ledger_factory(ledger_days, nav):
        rows = [{"ticker": "T", "date": day, "nav": nav} for day in ledger_days]
        return lambda: table(large, run.ledger.schema, rows)

    run.ledger.commit(1, make_ledger_factory(days[:300], 1))
    run.ledger.commit(2, make_ledger_factory(days[299:], 2))
    ledger = run.restated_ledger(2)
    expected = [
        *((day, 1, 1) for day in days[:299]),
        (days[299], 2, 1),
        (days[300], 2, None),
    ]
    assert collect_sorted_tuples(ledger, "date", "nav", "previous_nav") == expected
    assert count_shuffled_rows(ledger, "ticker") < 10
