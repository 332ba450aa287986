"""Test CSV I/O, JSON downloads and incrementally loaded tables. Malformed inputs are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.plans import count_scanned_rows
from tests.rows import MONDAY, table, collect_sorted_tuples, values
from tickloom import schemas
from tickloom.errors import InvalidConfig, MissingInput
from tickloom.operators.cleaning import clean_market, clean_news
from tickloom.sources import formats, responses
from tickloom.sources.inputs import Inputs
from tickloom.sources.loads import AppendTable, UpsertTable, make_key_filter

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "integer")


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def read_part_files(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'a"b',
        '"',
        '\\"',
        "\\",
        "a\r\nb",
        "a\nb",
        "\r",
        " a ",
        "\t",
        "NA",
        "null",
    ]
    texts += ["#x", "\ufeffx", "é😀利", "x" * 100_000, "", None, 'q\0"']
    rng = random.Random(1)
    texts += [
        "".join(rng.choices('a\0\0"",\\\r\n ', k=rng.randint(1, 8)))
        for _ in range(3_000)
    ]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = table(spark, "first string, n int, last string", rows)
    formats.csv_sink(df, str(tmp_path))
    actual = formats.csv_scan(spark, str(tmp_path), df.schema)
    assert (
        values(actual, "first", "n")
        == values(actual, "last", "n")
        == [t or None for t in texts]
    )


def test_csv_round_trip_preserves_timestamp_and_double_precision(spark, tmp_path):
    timestamp = datetime(2024, 1, 1, 23, 59, 59, 999999, UTC)
    df = table(spark, "at timestamp, x double", [(timestamp, 0.1 + 0.2)])
    formats.csv_sink(df, str(tmp_path))
    assert (
        read_part_files(tmp_path)
        == "at,x\n2024-01-01T23:59:59.999999Z,0.30000000000000004\n"
    )
    assert_same_rows(formats.csv_scan(spark, str(tmp_path), df.schema), df)


def test_empty_csv_write_overwrites_existing_data_and_keeps_header(spark, tmp_path):
    df = table(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    formats.csv_sink(df, str(tmp_path))
    formats.csv_sink(df.filter(F.col("value") > 1).orderBy("key"), str(tmp_path))
    assert read_part_files(tmp_path) == "key,value\n"
    assert (
        formats.csv_scan(spark, str(tmp_path), KEY_VALUE_SCHEMA).columns
        == KEY_VALUE_SCHEMA.names
    )


@pytest.mark.parametrize(
    "sink", [formats.csv_sink, formats.parquet_sink, formats.json_sink]
)
def test_sink_refuses_to_overwrite_non_dataset_directory(spark, tmp_path, sink):
    write(tmp_path / "notes.txt", "keep me")
    with pytest.raises(InvalidConfig, match="notes.txt"):
        sink(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_metrics_json_rounds_to_ten_decimals_and_keeps_nulls(spark, tmp_path):
    metrics = table(
        spark, "ticker string, sharpe double, win_rate double", [("T", None, 1 / 3)]
    )
    formats.metrics_json_sink(metrics, str(tmp_path))
    actual = json.loads(read_part_files(tmp_path))
    assert actual == {"ticker": "T", "sharpe": None, "win_rate": 0.3333333333}


def test_csv_feeds_without_sequence_numbers_are_ingested_in_file_order(spark, tmp_path):
    header = "date,ticker,open,high,low,close,volume\r\n"
    format_line = "2024-01-01,T,1,1,1,{},1\r\n".format
    write(tmp_path / "raw_bars.csv" / "b.csv", header + format_line(1) * 50)
    write(tmp_path / "raw_bars.csv" / "a.csv", header + format_line(3) + format_line(2))
    articles = (
        'ticker,extra,title,published_utc\nT,x,"two\nlines",2024-01-01T00:00:00Z\n'
    )
    write(tmp_path / "raw_news.csv", articles)
    inputs = Inputs(spark, str(tmp_path))
    assert collect_sorted_tuples(clean_market(inputs.raw_bars()), "close") == [(3.0,)]
    assert collect_sorted_tuples(clean_news(inputs.raw_news()), "date", "title") == [
        (MONDAY, "two\nlines")
    ]
    with pytest.raises(MissingInput, match="target_feed"):
        inputs.target_feed()


def test_large_bar_file_is_split_across_partitions_and_preserves_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    lines = [f"2024-01-01,T,1,1,1,{close},1\n" for close in range(500, 0, -1)]
    write(
        tmp_path / "raw_bars.csv",
        "date,ticker,open,high,low,close,volume\n" + "".join(lines),
    )
    raw_bars = Inputs(session, str(tmp_path)).raw_bars()
    assert raw_bars.select(F.spark_partition_id()).distinct().count() > 5
    assert collect_sorted_tuples(clean_market(raw_bars), "close") == [(500.0,)]


def test_tickers_are_read_from_file_names(spark, tmp_path):
    header = "date,sent_mean,sent_sum,sent_count\r\n"
    suffix = "_sentiment_daily.csv"
    ticker_by_prefix = {
        "BRK.b": "BRK.b",
        "a_b": "a_b",
        "a b+c": "a b+c",
        "N%2FA": "N/A",
        "é%": "é%",
    }
    for prefix in ticker_by_prefix:
        write(tmp_path / f"{prefix}{suffix}", header + "2024-01-01,0.5,1.0,2\r\n")
    write(tmp_path / f"EMPTY{suffix}", header)
    write(tmp_path / "T_prices.csv", "not,these\r\n1,2\r\n")
    sentiment = formats.ticker_files_scan(
        spark, str(tmp_path), suffix, schemas.DAILY_SENTIMENT
    )
    assert collect_sorted_tuples(sentiment) == [
        (ticker, MONDAY, 0.5, 1.0, 2) for ticker in sorted(ticker_by_prefix.values())
    ]


def test_only_complete_json_objects_are_readable(spark):
    payload = '{"results": [{"t": 0}]}'
    valid = [payload, f" \n{payload}\n", "{}", '{"results": 5}', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "5",
        f"[{payload}]",
        payload[:-1],
        payload[:-2],
        payload.replace('"', "'"),
    ]
    invalid += [
        payload + suffix for suffix in (" x", "}", "]", "{}", ",{}", ', "more": 1')
    ]
    invalid += [payload.replace("0}", value) for value in ("NaN}", "abc}", "0},")]
    # These suffixes would close an array or object that the parser wraps around the body.
    injections = [
        '],"x":[1',
        '],"closed":true}',
        ',{"seal":0}]}',
        f'],"values":[{{}},{payload}',
    ]
    invalid += [payload + suffix for suffix in injections]
    rows = [
        (response_id, "T", body) for response_id, body in enumerate(valid + invalid)
    ]
    parsed = responses.parse_bar_responses(table(spark, schemas.BAR_RESPONSES, rows))
    assert values(parsed, "readable", "response_id") == [
        body in valid for *_, body in rows
    ]
    assert collect_sorted_tuples(responses.flatten_bars(parsed), "response_id") == [
        (0,),
        (1,),
    ]
    assert responses.failed_downloads(parsed).count() == len(rows) - 2


def test_type_mismatch_nulls_only_the_affected_value(spark, tmp_path):
    results = [
        {"t": 86_400_000, "o": "1.5", "h": {"x": 1}, "l": True, "c": 2},
        7,
        {"v": 3.5},
    ]
    results += ['{"t": 0, "c": 1}', [{"c": 1}], {"note": 'a "quoted" \\', "c": 4}]
    write(
        tmp_path / "ticker=007" / "12.json", json.dumps({"results": results}, indent=1)
    )
    assert collect_sorted_tuples(responses.bars_from_json(spark, str(tmp_path))) == [
        (12, 1, "007", date(1970, 1, 2), None, None, None, 2.0, None),
        (12, 2, "007", None, None, None, None, None, None),
        (12, 3, "007", None, None, None, None, None, 3.5),
        (12, 4, "007", None, None, None, None, None, None),
        (12, 5, "007", None, None, None, None, None, None),
        (12, 6, "007", None, None, None, None, 4.0, None),
    ]


def test_news_ingest_seq_is_ordered_by_page_then_response_id(spark, tmp_path):
    for page_no, response_id, ids in [
        (10, 1, "e"),
        (2, 9, "cd"),
        (2, 3, "ab"),
        (1, 4, ""),
    ]:
        body = json.dumps({"results": [{"id": article_id} for article_id in ids]})
        write(
            tmp_path / "ticker=T" / f"page_no={page_no}" / f"{response_id}.json", body
        )
    articles = responses.news_from_json(spark, str(tmp_path))
    assert collect_sorted_tuples(articles, "ingest_seq", "id") == list(
        enumerate("abcde", 1)
    )


def test_load_commit_is_idempotent_and_atomic(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    append_table.commit(1, lambda: table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    append_table.commit(1, lambda: pytest.fail("a finished load was computed again"))
    write(tmp_path / "load_no=2" / "part-0.parquet", "the start of a file")
    assert collect_sorted_tuples(append_table.read()) == [("a", 1, 1)]
    append_table.commit(2, lambda: table(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    assert collect_sorted_tuples(append_table.read()) == [("a", 1, 1), ("a", 2, 2)]
    with pytest.raises(InvalidConfig, match="above 2"):
        append_table.commit(0, lambda: table(spark, KEY_VALUE_SCHEMA, []))


def test_compacted_loads_are_read_from_one_directory(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    load_numbers = [0, 1, 2, 5, 6, 8, 9]
    for load_no in load_numbers:
        append_table.commit(
            load_no,
            lambda load_no=load_no: table(spark, KEY_VALUE_SCHEMA, [("a", load_no)]),
        )
        if load_no == 6:
            append_table.compact()

    def count_input_dirs() -> int:
        return len({Path(file).parent for file in append_table.read().inputFiles()})

    assert count_input_dirs() == 3
    for before in (1, 3, 6, 10):
        assert collect_sorted_tuples(append_table.read(before)) == [
            ("a", n, n) for n in load_numbers if n < before
        ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_tuples(append_table.read())
    # Simulate a job failure during compaction.
    Path(tmp_path, "_compacted", "load_no=6", "_SUCCESS").unlink()
    assert values(append_table.read(), "value", "value") == load_numbers
    append_table.compact()
    assert count_input_dirs() == 1
    assert values(append_table.read(), "value", "value") == load_numbers


@pytest.mark.parametrize(("limit", "keys"), [(2, [None, "a"]), (1, [None, "a", "b"])])
def test_key_filter_applies_only_within_broadcast_limit(
    spark, tmp_path, monkeypatch, limit, keys
):
    monkeypatch.setattr("tickloom.sources.loads.MAX_BROADCAST_KEYS", limit)
    upsert_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    upsert_table.commit(
        0, lambda: table(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), (None, 1)])
    )
    key_filter = make_key_filter(table(spark, "key string", [("a",), (None,)]))
    assert values(upsert_table.read(only=key_filter), "key", "key") == keys


def test_key_filter_enables_data_skipping_by_date(large, tmp_path):
    date_col = F.date_from_unix_date((F.col("id") % 1_000).cast("int")).alias("date")
    history = large.range(400_000, numPartitions=1).select(date_col, "id")
    upsert_table = UpsertTable(large, str(tmp_path), history.schema, ["date", "id"])
    upsert_table.commit(0, lambda: history)
    filtered_df = upsert_table.read(
        only=make_key_filter(history.filter("id IN (998, 999)"))
    )
    assert count_scanned_rows(filtered_df) <= 20_000 and values(
        filtered_df, "id", "id"
    ) == [998, 999]


@pytest.mark.parametrize("compacted_after", [(), (1, 3)])
def test_upserts_replace_by_key(spark, tmp_path, compacted_after):
    upsert_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_load = dict.fromkeys(["a", "b", "z", None], 1)
    loads = [initial_load, {"a": None, None: 2}, {}, {"a": 4, "b": None}, {"c": 5}]
    for load_no, load in enumerate(loads):
        upsert_table.commit(
            load_no, lambda load=load: table(spark, KEY_VALUE_SCHEMA, load.items())
        )
        if load_no in compacted_after:
            upsert_table.compact()
    expected = {}
    for load_no, load in enumerate(loads):
        expected |= load
        rows = collect_sorted_tuples(
            upsert_table.read(before=load_no + 1), "key", "value"
        )
        assert len(rows) == len(expected) and dict(rows) == expected
