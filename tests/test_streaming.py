"""Tests for streaming crash recovery, micro-batch boundaries and the kill switch.

``test_sql_agreement`` already checks that each stream, restarted after every micro-batch, matches
its batch result.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.plans import explain_plan, nodes
from tests.rows import FRIDAY, MONDAY, table, collect_sorted_tuples, values
from tickloom import schemas
from tickloom.errors import JobStopped
from tickloom.queries import load_sql
from tickloom.runtime import checkpointed
from tickloom.sources.inputs import Inputs
from tickloom.streaming.accounts import LedgerStream, LiveTargetStream
from tickloom.streaming.alerts import RegimeAlertStream
from tickloom.streaming.core import RAW_BARS, RAW_NEWS
from tickloom.streaming.feeds import (
    CleanBarStream,
    DailySentimentStream,
    NewsPageStream,
)
from tickloom.streaming.replay import split_by_arrival, replay


def write_and_stream(spark, base_dir, feed, rows):
    table(spark, feed.schema, rows).write.mode("append").parquet(
        str(base_dir / feed.name)
    )
    return feed.stream(spark, str(base_dir))


def test_reprocessing_uncommitted_batch_is_idempotent(spark, tmp_path):
    job = DailySentimentStream(spark, str(tmp_path), classifier=None)
    article = ("T", "a", f"{MONDAY}T12:00:00Z")
    job.start(
        write_and_stream(spark, tmp_path, RAW_NEWS, [(1, *article)])
    ).awaitTermination()
    # Simulate a crash between writing the output table and committing the batch.
    for commit_file in Path(tmp_path, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    new_rows = [(2, *article), (3, "T", "b", article[2])]
    stream = write_and_stream(spark, tmp_path, RAW_NEWS, new_rows)
    query = job.start(stream, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_tuples(job.read(), "sent_count") == [(2,)]


def test_state_store_updates_only_keys_in_batch(spark, tmp_path):
    job = CleanBarStream(spark, str(tmp_path))
    first_batch = [(seq, f"T{seq}", MONDAY, 1, 1, 1, 1, 1) for seq in range(500)]
    job.start(
        write_and_stream(spark, tmp_path, RAW_BARS, first_batch)
    ).awaitTermination()
    second_batch = [
        first_batch[0],
        *((seq, "T1", FRIDAY, 1, 1, 1, seq, 1) for seq in range(900, 500, -1)),
    ]
    query = job.start(write_and_stream(spark, tmp_path, RAW_BARS, second_batch))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert collect_sorted_tuples(job.bars.changes(1), "ticker", "close") == [
        ("T1", 501)
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    for seq, day in enumerate([MONDAY, MONDAY, FRIDAY]):
        bar = table(spark, schemas.RAW_BARS, [(seq, "T", day, 1, 1, 1, seq + 1, 1)])
        bar.coalesce(1).write.mode("append").parquet(str(tmp_path / RAW_BARS.name))
    job = CleanBarStream(spark, str(tmp_path))
    job.start(RAW_BARS.stream(spark, str(tmp_path), batch_bytes=1)).awaitTermination()
    assert collect_sorted_tuples(job.bars.read(), "date", "close", "load_no") == [
        (MONDAY, 1, 0),
        (FRIDAY, 3, 2),
    ]


def test_classifier_skips_duplicate_and_undated_articles(spark, tmp_path):
    timestamp = f"{MONDAY}T12:00:00Z"
    articles = [
        ("a", timestamp, "kept"),
        ("a", timestamp, "repeat"),
        ("b", None, "undated"),
    ]
    articles += [
        ("a", timestamp, "repeat"),
        ("b", timestamp, "repeat"),
        (None, timestamp, "kept"),
    ]
    news = table(
        spark, schemas.RAW_NEWS, [(seq, "T", *row) for seq, row in enumerate(articles)]
    )
    job = DailySentimentStream(
        spark,
        str(tmp_path),
        lambda texts: [{"kept. ": "positive"}[text] for text in texts],
    )
    assert collect_sorted_tuples(replay(job, news, batches=2), "sent_sum") == [(2,)]


def test_alerts_are_independent_of_micro_batch_and_arrow_batch_size(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    bars = Inputs(session, awkward_dir).raw_bars()
    alerts = replay(RegimeAlertStream(session, str(tmp_path)), bars, batches=5)
    assert_same_rows(alerts, run_sql(load_sql("stream_regime_alerts"), awkward_dir))


def test_malformed_pages_are_reported(spark, tmp_path):
    # Synthetic response bodies: one truncated and duplicated, one valid but with no results.
    pages = table(
        spark, schemas.NEWS_PAGES, [(1, "T", 1, '{"res')] * 2 + [(2, "T", 1, "{}")]
    )
    job = NewsPageStream(spark, str(tmp_path))
    assert replay(job, pages, batches=1).isEmpty()
    assert collect_sorted_tuples(job.unreadable.read(), "response_id") == [(1,)]


def test_rejected_target_rows_are_reported_with_reason(spark, tmp_path):
    rows = [
        (1, "T", None, 1, 0, 1, 20),
        (2, "T", FRIDAY, 0, 0, 1, 20),
        (3, "T", MONDAY, None, 0, 1, 20),
        (4, "T", MONDAY, 1, 0, 1, 20),
        (5, "T", FRIDAY, 1, None, 1, 20),
        (6, "T", FRIDAY, 1, 0, 1, -1),
    ]
    job = LedgerStream(spark, str(tmp_path))
    targets = table(spark, schemas.TARGET_FEED, rows)
    assert collect_sorted_tuples(replay(job, targets, batches=2), "date") == [(MONDAY,)]
    assert dict(collect_sorted_tuples(job.refused.read(), "ingest_seq", "reason")) == {
        1: "null_date",
        2: "bad_close",
        4: "already_booked",
        5: "missing_number",
        6: "negative_cost",
    }


def test_kill_switch_stops_live_targets_and_restart_loses_no_data(spark, tmp_path):
    rows = [(1, "T", MONDAY, 1, 1, 1, 1, 1), (2, "T", FRIDAY, 1, 1, 1, 2, 1)]
    bars = write_and_stream(spark, tmp_path, RAW_BARS, rows)
    news = write_and_stream(spark, tmp_path, RAW_NEWS, [])
    switch_states = iter([True, False, True, False, False])
    job = LiveTargetStream(
        spark, str(tmp_path), None, kill_switch=lambda: next(switch_states)
    )
    with pytest.raises(JobStopped):
        job.start(bars, news)
    with pytest.raises(StreamingQueryException, match="kill switch"):
        job.start(bars, news).awaitTermination()
    assert job.read().isEmpty()
    job.start(bars, news).awaitTermination()
    assert collect_sorted_tuples(job.read(), "ticker", "date", "close") == [
        ("T", FRIDAY, 2.0)
    ]


def test_split_by_arrival_covers_all_rows_in_order(spark):
    slices = [
        values(batch, "id", "id")
        for batch in split_by_arrival(spark.range(100), "id", 4)
    ]
    assert sum(slices, []) == list(range(100)) and min(map(len, slices)) > 20


def test_dedup_uses_one_shuffle_and_rocksdb_state_in_any_session(
    spark, tmp_path, monkeypatch
):
    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return checkpointed(df)

    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    monkeypatch.setattr("tickloom.streaming.core.checkpointed", checkpoint_spy)
    job = CleanBarStream(session, str(tmp_path))
    plans = []
    duplicates = [(seq, "T", MONDAY, 1, 1, 1, seq, 1) for seq in (2, 1)]
    query = job.start(write_and_stream(session, tmp_path, RAW_BARS, duplicates))
    query.awaitTermination()
    assert collect_sorted_tuples(job.read(), "close") == [(1,)]
    assert [len(nodes(plan, "Exchange")) for plan in plans] == [1]
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert session.conf.get(provider_key, None) is None
