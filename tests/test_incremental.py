"""Incremental loads write only changed rows and can be replayed or resumed after interruption."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import table, collect_sorted_tuples, weekdays
from tickloom import schemas
from tickloom.errors import MissingInput
from tickloom.operators.cleaning import clean_market
from tickloom.operators.ledger import position_ledger
from tickloom.plans import incremental
from tickloom.plans.strategy import Strategy

DAYS = weekdays(12)


def raw_bars(spark, *rows):
    """Build raw bars from (ingest_seq, ticker, day index, close) tuples."""
    records = [
        (seq, ticker, DAYS[day], 1, 1, 1, close, 1) for seq, ticker, day, close in rows
    ]
    return table(spark, schemas.RAW_BARS, records)


def raw_news(spark, *rows):
    """Build synthetic articles from (ingest_seq, id, day index, title) tuples."""
    records = [
        (seq, "T", article_id, f"{DAYS[day]}T12:00:00Z", title)
        for seq, article_id, day, title in rows
    ]
    return table(spark, schemas.RAW_NEWS, records)


def make_stub_classifier():
    """Return a classifier that uses each text as its label and fails on "again" to catch rescoring."""
    return lambda texts: [1 / 0 if "again" in text else text for text in texts]


def remove_success_marker(stored_table, load_no):
    Path(stored_table.path, f"load_no={load_no}", "_SUCCESS").unlink()


def test_merge_deduplicates_bars_by_lowest_ingest_seq_across_loads(spark, tmp_path):
    bars = incremental.CleanBarTable(spark, str(tmp_path))
    bars.merge(1, raw_bars(spark, (10, "T", 0, 0), (11, "T", 1, 5), (12, "T", 2, 5)))
    second_batch = raw_bars(spark, (20, "T", 0, 6), (1, "T", 1, 6), (2, "T", 2, 0))
    for load_no in (2, 2, 3):
        bars.merge(load_no, second_batch)
        assert collect_sorted_tuples(bars.read(), "date", "close", "load_no") == [
            (DAYS[1], 6.0, 2)
        ]
    assert bars.table.changes(3).isEmpty()


def test_upsert_is_idempotent(spark, tmp_path):
    history = incremental.BarHistory(spark, str(tmp_path))
    history.upsert(1, clean_market(raw_bars(spark, (1, "T", 0, 5), (2, "T", 1, 5))))
    updates_df = clean_market(raw_bars(spark, (1, "T", 1, 6), (2, "T", 2, 7)))
    first_result = collect_sorted_tuples(
        history.upsert(2, updates_df), "close", "change_type"
    )
    second_result = collect_sorted_tuples(
        history.upsert(3, updates_df), "close", "change_type"
    )
    assert first_result == [(5, "kept"), (6, "updated"), (7, "inserted")]
    assert second_result == [(5, "kept"), (6, "unchanged"), (7, "unchanged")]


def test_rerun_reports_scopes_without_bars_and_preserves_their_rows(spark, tmp_path):
    bars = clean_market(
        raw_bars(spark, *((0, ticker, day, 5) for ticker in "TU" for day in (0, 1)))
    )
    panel = incremental.PanelTable(spark, str(tmp_path))
    panel.rebuild(1, bars)
    scopes = table(
        spark, schemas.RUN_SCOPES, [("T", DAYS[1], DAYS[1]), ("U", DAYS[5], DAYS[6])]
    )
    panel.rerun(2, bars, scopes)
    remove_success_marker(panel.table, 2)
    assert collect_sorted_tuples(panel.read(), "ticker") == [("T",), ("U",)]
    panel.rerun(2, bars, scopes)
    assert collect_sorted_tuples(panel.read(), "ticker") == [("U",)]
    assert collect_sorted_tuples(panel.failures.read(), "ticker") == [("U",)]


def test_articles_are_scored_once_and_deduplicated_by_lowest_ingest_seq(
    spark, tmp_path
):
    tables = incremental.SentimentTables(spark, str(tmp_path), make_stub_classifier())
    tables.merge(1, raw_news(spark, (10, "a", 0, "positive"), (11, "b", 1, "positive")))
    second_batch = raw_news(spark, (20, "a", 0, "again"), (1, "b", 0, "negative"))
    tables.merge(2, second_batch)
    remove_success_marker(tables.daily.table, 2)
    with pytest.raises(MissingInput, match="load 2 stopped midway"):
        tables.merge(3, raw_news(spark))
    tables.classifier = lambda texts: 1 / 0
    tables.merge(2, second_batch)
    assert collect_sorted_tuples(tables.daily.read()) == [("T", DAYS[0], 0.0, 0.0, 2)]


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    history = [
        (100 + day, ticker, day, 5 + day) for ticker in "TU" for day in range(11)
    ]
    bars = [raw_bars(spark, *history), raw_bars(spark, (200, "T", 11, 9))]
    news = [raw_news(spark), raw_news(spark, (1, "late", 2, "negative"))]
    features = incremental.FeatureTables(spark, str(tmp_path), make_stub_classifier())
    for load_no in (0, 1):
        features.refresh(load_no, bars[load_no], news[load_no])
    # The late-arriving article's day, the day whose forward return is backfilled, and the new day.
    changed_keys = [("T", DAYS[day]) for day in (2, 6, 11)]
    assert (
        collect_sorted_tuples(features.table.changes(1), "ticker", "date")
        == changed_keys
    )
    rebuilt_df = Strategy(
        bars[0].union(bars[1]), news[1], make_stub_classifier()
    ).features()
    assert_same_rows(features.read(), rebuilt_df)


def test_ledger_resumes_from_saved_state_without_duplicate_rows(spark, tmp_path):
    rows = [(seq, "T", day, 1, 0.01, 0.9, 20) for seq, day in enumerate(DAYS)]
    targets = table(
        spark, schemas.TARGET_FEED, [*rows, (99, "IDLE", DAYS[4], 1, 0, 1, 20)]
    )
    accounts = incremental.IncrementalLedger(spark, str(tmp_path))
    accounts.book(1, targets.filter(F.col("date") <= DAYS[5]))
    for load_no in (2, 2, 3):
        accounts.book(load_no, targets.filter(F.col("date") > DAYS[5]))
    assert_same_rows(
        accounts.ledger.read().select(*schemas.LEDGER.names), position_ledger(targets)
    )
    weights = collect_sorted_tuples(accounts.state.read(), "ticker", "position_weight")
    assert weights == [("IDLE", 0.25), ("T", 0.5)]
