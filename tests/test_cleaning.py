"""Tests for deduplication and validation of bars and news articles."""

import math
from datetime import date

from tests.rows import MONDAY, table, collect_sorted_tuples, weekdays
from tickloom import schemas
from tickloom.operators.cleaning import clean_market, clean_news

VALID_BAR = {
    "ticker": "T",
    "date": MONDAY,
    "open": 1,
    "high": 2,
    "low": 1,
    "close": 1,
    "volume": 9,
}
NOON = "2024-01-01T12:00:00Z"


def bars(spark, *overrides):
    rows = [
        VALID_BAR | {"ingest_seq": seq} | override
        for seq, override in enumerate(overrides)
    ]
    return table(spark, schemas.RAW_BARS, reversed(rows))


def test_drops_day_when_first_duplicate_is_invalid(spark):
    assert clean_market(bars(spark, {"close": 0}, {"close": 10})).isEmpty()


def test_deduplication_keeps_first_row_without_merging_fields(spark):
    assert clean_market(bars(spark, {"open": None}, {"close": 10})).isEmpty()
    assert collect_sorted_tuples(
        clean_market(bars(spark, {"close": 7}, {"close": 3})), "close"
    ) == [(7.0,)]


def test_validation_checks_only_missing_values_close_and_volume(spark):
    overrides = [
        {"volume": 0},
        {"high": 0.5},
        {"volume": -1},
        {"open": None},
        {"low": math.nan},
    ]
    days = weekdays(len(overrides))
    raw_df = bars(
        spark,
        *(
            override | {"date": day}
            for override, day in zip(overrides, days, strict=True)
        )
    )
    assert collect_sorted_tuples(clean_market(raw_df), "date") == [
        (days[0],),
        (days[1],),
    ]


def test_clean_market_is_idempotent(spark):
    cleaned_df = clean_market(bars(spark, {}, {"ticker": "t"}, {"ticker": "T "}))
    assert collect_sorted_tuples(clean_market(cleaned_df)) == collect_sorted_tuples(
        cleaned_df
    )
    assert cleaned_df.count() == 3


def test_deduplication_is_deterministic_without_ingest_seq(spark):
    for closes in ([3, 7], [7, 3]):
        unordered_df = bars(spark, *({"close": close} for close in closes)).drop(
            "ingest_seq"
        )
        assert collect_sorted_tuples(clean_market(unordered_df), "close") == [(3.0,)]


def test_null_and_empty_ids_deduplicate_to_one_article_per_ticker(spark):
    rows = [(1, "T", "", NOON), (2, "T", None, NOON), (3, "U", None, NOON)]
    cleaned_df = clean_news(table(spark, schemas.RAW_NEWS, rows))
    assert collect_sorted_tuples(cleaned_df, "ingest_seq", "id", "title") == [
        (1, None, ""),
        (3, None, ""),
    ]


def test_drops_article_when_first_duplicate_has_invalid_timestamp(spark):
    evening = "2024-01-01T23:30:00-05:00"
    rows = [(1, "T", "a", "pending"), (2, "T", "a", NOON), (3, "T", "b", evening)]
    cleaned_df = clean_news(table(spark, schemas.RAW_NEWS, rows))
    assert collect_sorted_tuples(cleaned_df, "id", "date") == [("b", date(2024, 1, 2))]


def test_news_deduplication_key_falls_back_to_available_columns(spark):
    rows = [
        (seq, "T", article_id, NOON, None, None, "url")
        for seq, article_id in enumerate("aab")
    ]
    raw_df = table(spark, schemas.RAW_NEWS, rows)
    assert clean_news(raw_df).count() == 2
    assert clean_news(raw_df.drop("id")).count() == 1
    assert clean_news(raw_df.drop("id", "article_url")).count() == 3
    assert clean_news(raw_df.drop("published_utc")).count() == 0
