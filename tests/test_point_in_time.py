"""Test that point-in-time targets match a full strategy run on each Friday's snapshot."""

import random
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import MONDAY, table, weekdays
from tickloom import schemas
from tickloom.analytics.point_in_time import point_in_time_targets
from tickloom.config import StrategyConfig
from tickloom.operators.features import returns_panel
from tickloom.plans.strategy import Strategy
from tickloom.runtime import checkpointed

LOOKBACKS = dict.fromkeys(
    ["vol_lookback", "mom_lookback", "rev_lookback", "volume_lookback"], 3
)
SHORT = StrategyConfig(**LOOKBACKS, z_window=4, min_adv_dollars=0.0)


def test_late_and_replaced_rows_take_effect_from_their_load_week(spark):
    # Synthetic feeds: each key appears twice, and its first record may be invalid or loaded last.
    rng, bars, news = random.Random(1), [], []
    for seq, offset in enumerate([*range(42)] * 2):
        day = MONDAY + timedelta(offset)
        is_friday = day.weekday() == 4
        delay = 0 if is_friday else rng.choice([0, 0, 3, 9, 20])
        loaded_at = datetime.combine(day + timedelta(delay), time(), UTC)
        close = rng.uniform(9, 11) if is_friday or rng.random() < 0.8 else 0
        bars.append((seq, "T", day, 1, 1, 1, close, 1, loaded_at))
        published = day - timedelta(seq % 3)
        title = rng.choice(["positive", "negative"])
        news.append(
            (
                seq,
                "T",
                str(offset),
                f"{published}T12:00:00Z",
                title,
                None,
                None,
                loaded_at,
            )
        )
    feeds = table(spark, schemas.RAW_BARS, bars), table(spark, schemas.RAW_NEWS, news)
    actual = checkpointed(point_in_time_targets(Strategy(*feeds, list, SHORT)))
    for friday in (MONDAY + timedelta(25), MONDAY + timedelta(32)):
        cutoff = datetime.combine(friday + timedelta(3), time(), UTC)
        snapshot = Strategy(
            *(feed.filter(feed.loaded_at < cutoff) for feed in feeds), list, SHORT
        )
        on_friday = F.col("date") == friday
        expected = (
            snapshot.targets()
            .filter(on_friday)
            .select(actual.columns)
            .dropna()
            .toArrow()
        )
        assert expected.num_rows == 1
        assert_same_rows(actual.filter(on_friday), expected)


def test_snapshot_is_reused_until_late_data_revises_history(spark, monkeypatch):
    def get_load_time(day, is_late):
        return datetime.combine(day + timedelta(7 * is_late), time(), UTC)

    def returns_panel_spy(bars, config):
        calls.append((bars.select("ticker").distinct().count(), bars.count()))
        return returns_panel(bars, config)

    # Twenty weeks of synthetic data, with one bar and one article arriving a week late.
    rng = random.Random(2)
    days = weekdays(100)
    calls = []
    bars = [
        (seq, "T", day, 1, 1, 1, rng.uniform(9, 11), 1, get_load_time(day, seq == 33))
        for seq, day in enumerate(days)
    ]
    news = [
        (
            1,
            "T",
            "a",
            f"{days[64]}T12:00:00Z",
            "positive",
            None,
            None,
            get_load_time(days[64], True),
        )
    ]
    feeds = table(spark, schemas.RAW_BARS, bars), table(spark, schemas.RAW_NEWS, news)
    config = StrategyConfig(**LOOKBACKS, z_window=8, min_adv_dollars=0.0)
    monkeypatch.setattr(
        "tickloom.analytics.point_in_time.returns_panel", returns_panel_spy
    )
    actual = checkpointed(point_in_time_targets(Strategy(*feeds, list, config)))
    ((n_snapshots, n_rows),) = calls
    assert n_snapshots == 3 and n_rows <= len(days) + 2 * config.bars_per_decision
    assert actual.count() == 20
    for friday in (days[34], days[39], days[64], days[69]):
        cutoff = get_load_time(friday + timedelta(3), False)
        snapshot = Strategy(
            *(feed.filter(feed.loaded_at < cutoff) for feed in feeds), list, config
        )
        on_friday = F.col("date") == friday
        expected = snapshot.targets().filter(on_friday).select(actual.columns)
        assert_same_rows(actual.filter(on_friday), expected)
