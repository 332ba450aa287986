"""Tests for column expressions against hand-calculated results."""

import math
from datetime import UTC, date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.rows import FRIDAY, table, values, weekdays
from tickloom.config import StrategyConfig
from tickloom.errors import InvalidConfig
from tickloom.functions import calendar, numeric, sentiment, signals, sizing, windows


@pytest.fixture
def apply(spark):
    """Evaluate a column expression over one ticker's values on consecutive weekdays."""

    def evaluate(column_fn, inputs, data_type="double"):
        rows = [
            ("T", day, value)
            for day, value in zip(weekdays(len(inputs)), inputs, strict=True)
        ]
        df = table(spark, f"ticker string, date date, x {data_type}", rows)
        return values(df, column_fn(F.col("x")), "date")

    return evaluate


def test_winsorize_preserves_missing_values(apply):
    inputs = [-4.0, None, math.nan, 0.5, math.inf]
    assert apply(signals.winsorize, inputs) == [-3.0, None, None, 0.5, 3.0]


def test_is_finite(apply):
    inputs = [0.0, None, math.nan, -math.inf]
    assert apply(numeric.is_finite, inputs) == [True, False, False, False]


def test_scan_returns_every_state_across_chunks(apply):
    arrays = [list(range(size)) for size in (0, 1, 63, 64, 65, 200)]
    actual = apply(
        lambda x: numeric.scan(x, F.lit(5), lambda a, b: a + b), arrays, "array<int>"
    )
    assert actual == [list(accumulate(array, initial=5))[1:] for array in arrays]


def test_rolling_requires_full_window(apply):
    means = apply(lambda x: windows.rolling(F.avg, x, 2), [1.0, 3.0, None, 5.0, 7.0])
    assert means == [None, 2.0, None, None, 6.0]


def test_forward_fill_starts_at_zero(apply):
    assert apply(windows.forward_fill, [None, 0.03, None]) == [0.0, 0.03, 0.03]


def test_parse_instant_accepts_only_complete_valid_timestamps(apply):
    valid = {
        "2025-01-03T23:30:00-05:00": datetime(2025, 1, 4, 4, 30, tzinfo=UTC),
        "2025-01-03T00:00:00.1234569999Z": datetime(
            2025, 1, 3, 0, 0, 0, 123456, tzinfo=UTC
        ),
    }
    invalid = ["", "junk", "2025-01-03", "2025-01-03T10:00:00", "2025-01-03 10:00:00Z"]
    invalid += ["2025-02-30T10:00:00Z", "2025-01-03T24:00:00Z", "2025-01-03T10:00:60Z"]
    invalid += [
        "2025-01-03T10:00:00Z\n",
        "2025-01-03T10:00:00+01:60",
        "0000-01-01T00:00:00Z",
    ]
    parsed = apply(calendar.parse_instant, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_epoch_millis_convert_to_utc_dates(apply):
    days = apply(calendar.epoch_millis_date, [-1.0, 0.0, 86_399_999.0, 1e300, None])
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None, None]


def test_market_close_follows_daylight_saving_time(apply):
    closes = {
        datetime(2024, 1, 5, 21, tzinfo=UTC): date(2024, 1, 5),
        datetime(2024, 1, 5, 21, 0, 0, 1, tzinfo=UTC): date(2024, 1, 6),
        datetime(2024, 7, 5, 20, tzinfo=UTC): date(2024, 7, 5),
        datetime(2024, 7, 5, 20, 30, tzinfo=UTC): date(2024, 7, 6),
        datetime(2024, 7, 6, 1, tzinfo=UTC): date(2024, 7, 6),
    }
    assert apply(calendar.first_close_date, list(closes), "timestamp") == list(
        closes.values()
    )


@pytest.mark.parametrize(
    ("frequency", "following"),
    [
        ("D", date(2024, 1, 6)),
        ("B", date(2024, 1, 8)),
        ("W-FRI", date(2024, 1, 12)),
        ("W-SUN", date(2024, 1, 7)),
        ("MS", date(2024, 2, 1)),
        ("ME", date(2024, 1, 31)),
    ],
)
def test_next_rebalance_day(apply, frequency, following):
    actual = apply(
        lambda x: calendar.next_rebalance_day(x, frequency), [FRIDAY], "date"
    )
    assert actual == [following]


def test_unknown_frequency_is_rejected(spark):
    with pytest.raises(InvalidConfig, match="fortnightly"):
        calendar.is_rebalance_day(F.col("date"), "fortnightly")


def test_news_text_depends_on_available_columns(apply):
    assert apply(lambda x: sentiment.news_text(x, x), [None, "a"], "string") == [
        ". ",
        "a. a",
    ]
    assert apply(lambda x: sentiment.news_text(x, None), [None, "a"], "string") == [
        "",
        "a",
    ]
    assert apply(lambda x: sentiment.news_text(None, x), ["a"], "string") == [""]


def test_label_score(apply):
    labels = ["POSITIVE", "very_negative", "negative/positive", "other", None]
    assert apply(sentiment.label_score, labels, "string") == [1.0, -1.0, 1.0, 0.0, 0.0]


def test_regime_changes_strictly_above_threshold(apply):
    regimes = apply(lambda x: signals.volatility_regime(x, 0.02), [0.02, 0.0201])
    assert regimes == ["risk_on", "risk_off"]


def test_gated_alpha_favours_trend_in_risk_on_and_reversion_in_risk_off(apply):
    def blend(*scores):
        scores = [F.lit(score).cast("double") for score in scores]
        return apply(
            lambda x: signals.gated_alpha(x, scores), ["risk_on", "risk_off"], "string"
        )

    assert blend(1, -1, 0.5) == pytest.approx([0.5, -0.3])
    assert blend(1, None, 0.5) == [None, None]


def test_liquidity_flag(apply):
    assert apply(lambda x: sizing.liquidity_flag(x, 5e6), [5e6, 4_999_999.0, None]) == [
        1,
        0,
        0,
    ]


def test_null_signal_targets_half_position(apply):
    def compute_weight(volatility):
        base = sizing.sigmoid_weight(F.lit(None).cast("double"), 1.0)
        return sizing.target_weight(
            base, sizing.vol_target_scale(volatility, 0.1), F.lit(1)
        )

    assert apply(compute_weight, [0.0, 0.005, 0.02]) == pytest.approx(
        [0.0, 0.5, 0.157485], abs=1e-6
    )


def test_execution_cost_rises_with_volatility_up_to_cap(apply):
    assert apply(lambda x: sizing.execution_cost(x, 10.0, 5.0), [0.0, 0.015, 0.06]) == [
        15,
        20,
        25,
    ]


def test_config_validation_reports_all_errors():
    with pytest.raises(
        InvalidConfig, match="weekly.*z_window.*vol_target.*initial_capital"
    ):
        StrategyConfig(
            rebalance_freq="weekly", z_window=1, vol_target=math.inf, initial_capital=0
        )
