"""An incremental feature store refresh matches a full rebuild and recomputes only recent rows."""

import math

from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.rows import table, collect_sorted_tuples, weekdays
from tickloom import schemas
from tickloom.config import StrategyConfig
from tickloom.operators.features import returns_panel
from tickloom.plans.incremental import FeatureTables
from tickloom.plans.strategy import Strategy

DAYS = weekdays(201)
CONFIG = StrategyConfig(vol_lookback=4, volume_lookback=3, forward_horizon=2)
LOOKBACK = 6


def make_bar(seq, ticker, day, is_good=True):
    close = 50 + math.sin(day * len(ticker)) if is_good else 0
    return seq, ticker, DAYS[day], 1, 2, 1, close, 9 + day


def article(day):
    return day, "TALKED OF", str(day), f"{DAYS[day]}T12:00:00Z", "positive"


def test_refresh_recomputes_one_lookback_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    # Synthetic feeds. An invalid duplicate with a lower ingest_seq deletes the stored bar.
    days_by_ticker = dict.fromkeys(
        ["NEXT", "IDLE", "TALKED OF", "LOST", "LOST FIRST"], range(200)
    )
    days_by_ticker |= {"SUSPENDED": range(20), "SHORT": range(2), "SPOILED": range(190)}
    days_by_ticker["GAP"] = [day for day in range(200) if day != 190]
    history = [
        make_bar(5, ticker, day)
        for ticker, days in days_by_ticker.items()
        for day in days
    ]
    history += [make_bar(5, "SPOILED", day, is_good=False) for day in range(190, 200)]
    new_bars = [
        make_bar(9, ticker, 200)
        for ticker in ("NEXT", "SUSPENDED", "SHORT", "SPOILED", "NEW")
    ]
    new_bars += [
        make_bar(9, "GAP", 190),
        make_bar(1, "LOST", 195, False),
        make_bar(1, "LOST FIRST", 0, False),
    ]

    def make_feeds(bars, *days):
        news = table(spark, schemas.RAW_NEWS, map(article, days))
        return table(spark, schemas.RAW_BARS, bars), news

    def count_by_ticker(df):
        return dict(collect_sorted_tuples(df.groupBy("ticker").count()))

    def spy_returns_panel(bars, config):
        recomputed_counts.update(count_by_ticker(bars))
        return returns_panel(bars, config)

    recomputed_counts, classifier_factory = {}, list
    store = FeatureTables(spark, str(tmp_path), classifier_factory, CONFIG)
    store.refresh(1, *make_feeds(history, 179, 198))
    monkeypatch.setattr("tickloom.plans.incremental.returns_panel", spy_returns_panel)
    store.refresh(2, *make_feeds(new_bars, 180))

    days_from_change = {
        "NEXT": 1,
        "SUSPENDED": 1,
        "SPOILED": 1,
        "GAP": 10,
        "LOST": 4,
        "TALKED OF": 20,
    }
    expected = {ticker: LOOKBACK + days for ticker, days in days_from_change.items()}
    assert recomputed_counts == expected | {"SHORT": 3, "NEW": 1, "LOST FIRST": 199}
    # Two rows change: the new day and the day whose forward return it backfills.
    assert count_by_ticker(store.table.changes(2))["NEXT"] == 2
    full_rebuild = Strategy(
        *make_feeds(history + new_bars, 179, 180, 198), classifier_factory, CONFIG
    )
    assert_same_rows(store.read(), full_rebuild.features())


def test_flagging_new_days_does_not_shuffle_unchanged_history(large, tmp_path):
    store = FeatureTables(large, str(tmp_path), None)
    empty_news = table(large, schemas.RAW_NEWS, [])
    for load_no, days in enumerate([range(200), [200]], start=1):
        bars = table(large, schemas.RAW_BARS, [make_bar(day, "T", day) for day in days])
        store.refresh(load_no, bars, empty_news)
    flagged_df = store.marking_new(2)
    assert collect_sorted_tuples(flagged_df.filter("is_new"), "date") == [(DAYS[200],)]
    assert_same_rows(flagged_df.drop("is_new"), store.read())
    assert count_shuffled_rows(flagged_df, "ticker") < 10
