"""Tests for bucketing intermediate tables by ticker to avoid shuffles between stages."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.plans import explain_plan, nodes
from tests.rows import FRIDAY, table, collect_sorted_tuples, weekdays
from tickloom import schemas
from tickloom.errors import InvalidConfig
from tickloom.operators.features import feature_store, merge_sentiment
from tickloom.operators.metrics import performance_metrics, build_tearsheet_series
from tickloom.operators.scopes import filter_by_scopes
from tickloom.plans import stages
from tickloom.sources import workspace as datasets
from tickloom.sources.buckets import bucketed_scan, bucketed_sink
from tickloom.sources.formats import BUCKET_MARKER

DAYS = weekdays(5)


def bars(spark):
    rows = [(f"T{i}", day, 1, 1, 1, 1, 1) for day in reversed(DAYS) for i in range(40)]
    return table(spark, schemas.BARS, rows)


def count_shuffles(df) -> int:
    return len(nodes(explain_plan(df), "Exchange"))


def test_each_ticker_is_written_sorted_to_one_plain_parquet_file(spark, tmp_path):
    output_dir = tmp_path / "it's 100% odd"
    bucketed_sink(bars(spark), str(output_dir))
    files = [pq.read_table(part).to_pylist() for part in output_dir.glob("part-*")]
    keys_per_file = [[(row["ticker"], row["date"]) for row in rows] for rows in files]
    assert len(files) == 8 and all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(len({ticker for ticker, _ in keys}) for keys in keys_per_file) == 40
    assert_same_rows(bucketed_scan(spark, str(output_dir)), bars(spark))
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_scan_uses_stored_bucket_count_regardless_of_shuffle_partitions(
    large, tmp_path
):
    bucketed_sink(bars(large), str(tmp_path))
    other_session = large.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    counts = bucketed_scan(other_session, str(tmp_path)).groupBy("ticker").count()
    assert (
        count_shuffles(counts) == 0
        and collect_sorted_tuples(counts, "count") == [(len(DAYS),)] * 40
    )
    bucketed_sink(bars(other_session), str(tmp_path))
    assert [marker.name for marker in tmp_path.glob(f"{BUCKET_MARKER}*")] == [
        f"{BUCKET_MARKER}3"
    ]


def test_scope_filter_prunes_buckets(large, tmp_path):
    bucketed_sink(bars(large), str(tmp_path))
    scopes = table(large, schemas.RUN_SCOPES, [("T7", DAYS[1], DAYS[2])])
    counts = (
        filter_by_scopes(bucketed_scan(large, str(tmp_path)), scopes)
        .groupBy("ticker")
        .count()
    )
    assert "SelectedBucketsCount: 1 out of 8" in explain_plan(counts)
    assert collect_sorted_tuples(counts) == [("T7", 2)]


def test_sink_preserves_empty_table_columns_and_rejects_directory_with_unrelated_files(
    spark, tmp_path
):
    bucketed_sink(bars(spark).filter(F.col("close") < 0), str(tmp_path))
    stored_df = bucketed_scan(spark, str(tmp_path))
    assert (
        stored_df.columns == schemas.BARS.names
        and stored_df.groupBy("ticker").count().isEmpty()
    )
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InvalidConfig, match="notes.txt"):
        bucketed_sink(bars(spark), str(tmp_path))


def test_ledger_is_not_bucketed_when_account_is_too_large_for_one_task(
    workspace, short_segments
):
    rows = [
        (seq, "HOT", FRIDAY, 1, 0.01, 0.5, 20) for seq in range(10 * short_segments)
    ]
    stages.store_ledger(workspace, table(workspace.spark, schemas.TARGET_FEED, rows))
    ledger_dir = Path(workspace.path(datasets.LEDGER))
    assert not list(ledger_dir.glob(f"{BUCKET_MARKER}*"))
    assert workspace.read(datasets.LEDGER).count() == len(rows)


def test_merge_sentiment_matches_join(spark):
    news = [("T1", DAYS[0], 1, 2, 2), ("T1", DAYS[2], -1, -1, 1), ("T2", None, 1, 1, 1)]
    news += [("T3", DAYS[4], None, None, None), ("NO_BARS", DAYS[1], 1, 1, 1)]
    sentiment_df = table(spark, schemas.DAILY_SENTIMENT, news)
    panel = bars(spark).filter(F.col("date") != DAYS[2])
    assert_same_rows(
        merge_sentiment(panel, sentiment_df), feature_store(panel, sentiment_df)
    )
