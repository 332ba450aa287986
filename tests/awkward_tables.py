"""Small synthetic input tables that cover edge cases for the tests."""

import json
import math
import random
from dataclasses import asdict
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StringType, StructField, StructType

from tests.rows import arrow_table, weekdays
from tickloom import schemas
from tickloom.config import DEFAULTS

TERM_WEIGHTS = {"gain": 1, "soars": 3, "loss": -1, "fraud": -3}

# Bar count per ticker. Some tickers differ only in case or whitespace, or need quoting.
HISTORY_LENGTHS = {
    "A": 720,
    "a": 700,
    " A": 150,
    'Ü,"x"': 130,
    "FLAT": 120,
    "NA": 2,
    "ONE": 1,
}

_DAYS = weekdays(760, date(2021, 3, 30))
_NEAR_MISS_TERMS = ["GAIN", "re-gain", "lossless", "gainé", "ſoars"]
_WORDS = [*TERM_WEIGHTS, *_NEAR_MISS_TERMS, "利益", "null", '"a,b"', "\r\n"]
_EDGE_CASE_TIMESTAMPS = [
    "2022-02-30T10:00:00Z",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
]
_TIMESTAMP_SUFFIXES = ["Z", ".1234567Z", "-05:00", "+09:30", "", " ", "Z\n"]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    rng = random.Random(7)
    raw_news_schema = StructType(
        [*schemas.RAW_NEWS, StructField("publisher", StringType())]
    )
    tables = {
        "raw_bars": (
            schemas.RAW_BARS,
            _assign_ingest_metadata(rng, _generate_bars(rng)),
        ),
        "raw_news": (
            raw_news_schema,
            _assign_ingest_metadata(rng, _generate_news(rng)),
        ),
        "bar_responses": (schemas.BAR_RESPONSES, _generate_bar_responses(rng)),
        "news_pages": (schemas.NEWS_PAGES, _generate_news_pages(rng)),
        "target_feed": (schemas.TARGET_FEED, _generate_targets(rng)),
        "news_labels": (schemas.NEWS_LABELS, _generate_labels(rng)),
        "run_scopes": (schemas.RUN_SCOPES, _scopes()),
        "strategy_configs": (schemas.STRATEGY_CONFIGS, _generate_configs()),
        "sentiment_terms": (schemas.SENTIMENT_TERMS, list(TERM_WEIGHTS.items())),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _assign_ingest_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign ``ingest_seq`` in rough date order; about 10% of rows get a random ``loaded_at``."""
    rows.sort(key=lambda row: row["date"] + timedelta(rng.choice([0] * 20 + [3, 400])))
    for index, row in enumerate(rows):
        load_date = rng.choice(_DAYS) if rng.random() < 0.1 else row["date"]
        row.update(
            ingest_seq=3 * index - 50,
            loaded_at=datetime.combine(load_date, time(23), UTC),
        )
    return rows


def _generate_bars(rng: random.Random) -> list[dict]:
    bad_values = [
        {"open": None},
        {"high": math.nan},
        {"close": 0.0},
        {"volume": -1.0},
        {"low": 999.0},
    ]
    rows = []
    for ticker, length in HISTORY_LENGTHS.items():
        close = 50.0
        for index, day in enumerate(_DAYS[:length]):
            halted = ticker == "FLAT" or 200 < index < 300
            if not halted:
                log_return = rng.gauss(0, 0.035 if index % 160 > 100 else 0.01)
                close = round(
                    close * (0.25 if index == 400 else math.exp(log_return)), 3
                )
            volume = 0.0 if 220 < index < 280 else rng.uniform(1e5, 1e6)
            fields = (ticker, day, close, close + 1, close, close, volume)
            bar = dict(zip(schemas.BARS.names, fields, strict=True))
            random_draw = rng.random() if index > 2 else 1.0
            if random_draw < 0.04:
                rows.append(bar | rng.choice(bad_values))
            if random_draw < 0.05 and day.weekday() == 4:
                rows.append(bar | {"date": day + timedelta(1)})
            if not 0.03 < random_draw < 0.07:
                rows.append(bar)
    return rows + [rows[5] | {"volume": float(i)} for i in range(900)]


def _generate_article(rng: random.Random, day: date) -> dict:
    def random_text() -> str | None:
        return rng.choice([None, "", *[" ".join(rng.choices(_WORDS, k=4))] * 8])

    time_of_day = rng.choice(
        ["02:00:00", "20:00:00", "20:00:01", "21:00:00", "23:30:00"]
    )
    suffix = rng.choices(_TIMESTAMP_SUFFIXES, [20, 3, 3, 3, 1, 1, 1])[0]
    return {
        "id": rng.choice([None, "", *[f"n{rng.randrange(2500)}"] * 30]),
        "published_utc": rng.choice(
            [None, *_EDGE_CASE_TIMESTAMPS, *[f"{day}T{time_of_day}{suffix}"] * 80]
        ),
        "title": random_text(),
        "description": random_text(),
        "article_url": rng.choice(
            [None, "", *[f"https://example.com/{rng.randrange(900)}"] * 9]
        ),
    }


def _generate_news(rng: random.Random) -> list[dict]:
    tickers = rng.choices(
        ["A", "a", 'Ü,"x"', "ONE", "NO_BARS"], [20, 5, 2, 1, 1], k=2500
    )
    days = [_DAYS[0] + timedelta(rng.randrange(-10, 1060)) for _ in tickers]
    return [
        {"ticker": ticker, "date": day, **_generate_article(rng, day)}
        for ticker, day in zip(tickers, days, strict=True)
    ]


def _malformed_bodies(valid_body: str) -> list[str | None]:
    without_results = [
        "{}",
        '{"results": []}',
        '{"results": null}',
        '{"results": "none"}',
    ]
    return [
        None,
        "",
        "null",
        "<html>",
        valid_body[:-2],
        valid_body + "x",
        f"[{valid_body}]",
        *without_results,
    ]


def _generate_bar_responses(rng: random.Random) -> list[tuple]:
    def make_bar(day: date) -> dict:
        close = round(rng.uniform(49, 51), 2)
        epoch_ms = int(datetime.combine(day, time(23, 59), UTC).timestamp() * 1000)
        overrides = rng.choice(
            [{"t": None}, {"o": "50"}, {"c": -1}, {"v": [1]}, *[{}] * 60]
        )
        return {
            "t": epoch_ms,
            "o": close,
            "h": 52,
            "l": 48,
            "c": close,
            "v": 1e6,
            "n": {},
        } | overrides

    bodies = [
        (ticker, json.dumps({"results": [*map(make_bar, days), *extra]}, indent=indent))
        for ticker in ("A", "a", 'Ü,"x"', "UNSCOPED")
        for days, extra, indent in [
            (_DAYS[600:740], [], None),
            (_DAYS[730:], [7, None], 1),
        ]
    ]
    bodies += [("NA", body) for body in _malformed_bodies(bodies[0][1])]
    rows = [(index, *body) for index, body in enumerate(bodies)]
    return rows + rows[:2]


def _generate_news_pages(rng: random.Random) -> list[tuple]:
    def make_body(next_url: str | None) -> str:
        articles = [_generate_article(rng, rng.choice(_DAYS[600:])) for _ in range(60)]
        return json.dumps({"results": articles, "next_url": next_url})

    pages = [
        ("A", 2, make_body("more")),
        ("A", 1, "oops"),
        ("A", 1, make_body("more")),
        ("A", 2, make_body("")),
    ]
    pages += [
        ("a", 1, make_body("more")),
        ("a", 3, make_body(None)),
        ("UNSCOPED", 1, make_body("more")),
    ]
    pages += [
        ("NA", page_number, body)
        for page_number, body in enumerate(_malformed_bodies(make_body(None)), 1)
    ]
    rows = [(index, *page) for index, page in enumerate([*pages, ("ONE", 1, None)])]
    return rows + rows[:2]


def _generate_targets(rng: random.Random) -> list[tuple]:
    def make_rows(
        ticker: str, days: list[date | None], **overrides: float
    ) -> list[dict]:
        return [
            {
                "ticker": ticker,
                "date": day,
                "close": rng.choice([None, math.nan, *[10.0] * 20]),
                "ret_1d": rng.choice([None, math.inf, *[rng.gauss(0, 0.02)] * 60]),
                "target_weight_raw": rng.choice(
                    [math.nan, *[0.0, 1.0, rng.random()] * 20]
                ),
                "exec_cost_bps": 20.0,
                **overrides,
            }
            for day in days
        ]

    rows = make_rows("LONG", _DAYS[1:560] + _DAYS[680:])
    rows += make_rows(
        "HOT", sorted(_DAYS[540:640] + [_DAYS[588]] * 300 + [_DAYS[590]] * 100)
    )
    rows += make_rows("CASH", _DAYS[550:650], target_weight_raw=0.0)
    rows += make_rows("ONE", _DAYS[3:4], ret_1d=0.1, target_weight_raw=1.0)
    for ticker, crash_return in {"WIPED": -1.0, "OWING": -1.5}.items():
        rows += make_rows(ticker, _DAYS[:40], target_weight_raw=1.0)
        rows += make_rows(
            ticker, _DAYS[40:41], target_weight_raw=1.0, ret_1d=crash_return
        )
        rows += make_rows(ticker, _DAYS[580:600])
    rows += make_rows("UNDATED", [_DAYS[1], None, _DAYS[0]]) + make_rows(
        "BACK", _DAYS[5::-1]
    )
    rows += make_rows("FREE", _DAYS[:5], close=0.0) + make_rows(
        "PAID", _DAYS[:5], exec_cost_bps=-1.0
    )
    return [row | {"ingest_seq": 2 * index} for index, row in enumerate(rows)]


def _generate_labels(rng: random.Random) -> list[tuple]:
    labels = [
        None,
        "POSITIVE",
        " negative ",
        "non-negative",
        "negative/positive",
        "NEUTRE É",
        "",
    ]
    return [(f"n{rng.randrange(2600)}", rng.choice(labels)) for _ in range(900)]


def _scopes() -> list[tuple]:
    return [
        ("A", _DAYS[610], _DAYS[750], "most of the download"),
        ("a", _DAYS[700], _DAYS[100], "ends before it starts"),
        (" A", _DAYS[0], _DAYS[0], "a single bar"),
        ('Ü,"x"', _DAYS[20], _DAYS[-1], None),
        ("NA", _DAYS[0], _DAYS[-1], "only broken downloads"),
        ("UNKNOWN", _DAYS[0], _DAYS[-1], "no data at all"),
    ]


def _generate_configs() -> list[dict]:
    overrides = [
        {},
        {"vol_lookback": 2, "mom_lookback": 3, "rev_lookback": 1, "z_window": 7},
        {"rebalance_freq": "D", "max_position": 2.0, "min_adv_dollars": 0.0},
        {"rebalance_freq": "MS", "vol_lookback": 5_000},
        {"max_turnover": 0.0},
        {"rebalance_freq": "w-fri"},
        {"z_window": 1},
        {"initial_capital": 0.0},
        {"slip_bps": -1.0},
        {"vol_target": math.nan},
    ]
    return [
        asdict(DEFAULTS) | override | {"config_id": n}
        for n, override in enumerate(overrides)
    ]
