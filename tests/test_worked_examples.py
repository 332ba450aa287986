"""Tests for features, metrics and reports on small synthetic inputs with hand-computed results."""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from tests.rows import table, collect_sorted_tuples, values, weekdays
from tickloom import schemas
from tickloom.analytics import (
    accounts,
    bar_quality,
    news_impact,
    news_quality,
    regimes,
    trading,
)
from tickloom.analytics import signal_research as research
from tickloom.config import StrategyConfig
from tickloom.operators.features import returns_panel
from tickloom.operators.metrics import performance_metrics, build_tearsheet_series
from tickloom.operators.portfolio import compute_portfolio_targets
from tickloom.operators.signals import alpha_signals
from tickloom.sources.responses import parse_news_pages

SQRT_252 = 15.874507866
MON, TUE, WED, THU, FRI, NEXT_MON, *_, NEXT_FRI = weekdays(10)
SATURDAY = date(2024, 1, 6)


@pytest.fixture(scope="module")
def frame(spark):
    """Return a factory that builds a DataFrame from lists and scalars.

    Defaults to a single ticker on consecutive weekdays.
    """

    def build(**columns):
        num_rows = max(
            len(value) for value in columns.values() if isinstance(value, list)
        )
        columns = {"ticker": "T", "date": weekdays(num_rows)} | columns
        data = {
            name: x if isinstance(x, list) else [x] * num_rows
            for name, x in columns.items()
        }
        return spark.createDataFrame(pa.table(data)).coalesce(1)

    return build


@pytest.fixture(scope="module")
def ledger(frame):
    """Return a ledger whose strategy returns have mean 0.05 and sum of squared deviations 0.13."""
    return frame(
        nav=[100.0, 120.0, 96.0, 96.0, 120.0],
        strategy_ret_1d=[0.0, 0.2, -0.2, 0.0, 0.25],
        ret_1d=[0.3, 0.4, -0.4, 0.0, 0.5],
        position_weight=[0.5, 0.5, 0.5, 0.5, 0.25],
        target_weight_raw=[0.5, 0.9, 0.9, 0.9, -0.1],
        turnover=[0.5, 0.0, 0.0, 0.0, 0.25],
        trade_cost=[2.0, 0.0, 0.0, 0.0, 4.0],
        regime=["risk_on", "risk_off", "risk_off", "risk_on", "risk_off"],
        vol_21d=[None, 0.03, 0.05, 0.01, 0.04],
        close=10.0,
        adv_dollars_20d=100.0,
        exec_cost_bps=20.0,
    )


def assert_rows(df, *expected):
    assert collect_sorted_tuples(df) == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]


def test_all_performance_metrics(ledger):
    stddev = math.sqrt(0.13 / 4)
    expected = {
        "ticker": "T",
        "n_days": 5,
        "total_return": 0.2,
        "annual_return": 1.2**50.4 - 1,
        "annual_vol": stddev * SQRT_252,
        "sharpe": 0.05 / stddev * SQRT_252,
        "max_drawdown": -0.2,
        "avg_turnover": 0.15,
        "total_cost": 6.0,
        "final_nav": 120.0,
        "win_rate": 0.4,
        "avg_daily_return": 0.05,
    }
    assert performance_metrics(ledger).first().asDict() == pytest.approx(expected)


def test_tear_sheet(ledger):
    curves = build_tearsheet_series(ledger, StrategyConfig(sharpe_window=2)).drop(
        "ticker"
    )
    sharpe = SQRT_252 / math.sqrt(2)
    assert_rows(
        curves,
        (MON, 100, 0, 0.5, None),
        (TUE, 120, 0, 0.5, sharpe),
        (WED, 96, -0.2, 0.5, 0),
        (THU, 96, -0.2, 0.5, -sharpe),
        (FRI, 120, 0, 0.25, sharpe),
    )


def test_market_features(frame):
    bars = frame(
        close=[10.0, 20.0, 10.0, 15.0], volume=[1.0, 3.0, 5.0, 7.0], high=21.0, low=9.0
    )
    config = StrategyConfig(vol_lookback=2, volume_lookback=3, forward_horizon=2)
    assert_rows(
        returns_panel(bars, config).drop("ticker", *schemas.BAR_VALUES),
        (TUE, 1.0, 0.69314718, -0.25, 60, None, None, None, 0.6),
        (WED, -0.5, -0.69314718, None, 50, 3, 40, 1.5 / math.sqrt(2), 1.2),
        (THU, 0.5, 0.40546511, None, 105, 5, 215 / 3, 1 / math.sqrt(2), 0.8),
    )


def test_warm_up_ends_on_panel_rows_19_21_and_80(frame):
    closes = [10.0 + n * n % 7 for n in range(90)]
    bars = frame(close=closes, volume=1.0, high=1.0, low=1.0, sent_mean=0.0)
    rows = alpha_signals(returns_panel(bars)).orderBy("date").collect()
    columns = [
        "adv_dollars_20d",
        "vol_21d",
        "alpha_sentiment",
        "alpha_reversion",
        "alpha_combined",
    ]
    assert [1 + sum(row[name] is None for row in rows) for name in columns] == [
        19,
        21,
        60,
        65,
        80,
    ]


def test_price_rise_raises_trend_and_lowers_reversion_with_custom_config(frame):
    features = frame(
        close=[10.0, 10.0, 11.0], sent_mean=0.0, vol_21d=0.01, adv_dollars_20d=0.0
    )
    lookbacks = {"mom_lookback": 1, "rev_lookback": 1, "z_window": 2}
    stress = {"stress_slip_bps": 40, "stress_volatility": 0.04}
    config = StrategyConfig(
        **lookbacks, **stress, signal_limit=0.5, risk_on_weights=(0.9, 0.1, 0)
    )
    last_target = compute_portfolio_targets(
        alpha_signals(features, config), config
    ).filter(f"date = '{WED}'")
    actual = last_target.select(*schemas.SIGNALS, "alpha_combined", "exec_cost_bps")
    assert_rows(actual, (0.5, -0.5, 0, 0.4, 25))


def test_account_reports(ledger, frame):
    tracking_error = math.sqrt(0.126875 / 3) * SQRT_252
    assert_rows(
        accounts.buy_and_hold_comparison(ledger),
        ("T", 0.2, 0.26, -0.06, tracking_error, 0.5),
    )
    monthly_returns = accounts.period_returns(ledger, ["month"])
    assert_rows(monthly_returns, ("T", "month", MON, 5, 0.2, 0.75, 6, 120))
    assert_rows(accounts.drawdown_episodes(ledger), ("T", 1, WED, WED, FRI, 2, -0.2))
    assert_rows(
        accounts.tail_risk(ledger, [5, 21]), ("T", 5, 1, 0.2, 0.2), ("T", 21, 2, 0, 0.1)
    )
    split = frame(split_no=[1], train_start=MON, test_start=THU, test_end=FRI).drop(
        "date"
    )
    expected = ("T", 1, 3, 2, 0, SQRT_252 / math.sqrt(2), 0.25)
    assert_rows(accounts.walk_forward_metrics(ledger, split), expected)


def test_book_excludes_new_capital_from_pnl_and_forward_fills_nav(frame):
    df = frame(
        ticker=["A", "B", "A"], nav=[100.0, 99.0, 110.0], trade_cost=[0.0, 1.0, 0.0]
    )
    assert_rows(
        accounts.book_daily(df, initial_capital=100),
        (MON, 1, 1, 100, 0, 0, 0),
        (TUE, 2, 1, 199, -1, -0.005, 1),
        (WED, 2, 0, 209, 10, 10 / 199, 0),
    )


def test_trades_and_next_orders(ledger):
    assert_rows(
        trading.trade_blotter(ledger),
        ("T", MON, "buy", 0.5, 51, 5.1, 2, 0.51, False),
        ("T", FRI, "sell", 0.25, 31, 3.1, 4, 0.31, True),
    )
    expected = ("T", FRI, NEXT_FRI, 120, 0.25, -0.1, -0.25, -30, 0.06, False)
    assert_rows(trading.next_rebalance_orders(ledger), expected)


def test_regime_reports(ledger, frame):
    assert_rows(
        regimes.regime_spells(ledger).drop("ticker"),
        (1, "risk_on", MON, MON, 1, 0.3, None),
        (2, "risk_off", TUE, WED, 2, -0.16, 0.05),
        (3, "risk_on", THU, THU, 1, 0, 0.01),
        (4, "risk_off", FRI, FRI, 1, 0.5, 0.04),
    )
    assert_rows(
        regimes.regime_performance(ledger).drop("ticker", "sharpe"),
        ("risk_off", 2, -24, 0, 0.5, -0.1),
        ("risk_on", 2, 44, 4, 0.5, 0.225),
    )
    market = frame(
        ticker=["A", "A", "B", "C"],
        date=[MON, TUE, TUE, TUE],
        regime=["risk_on", "risk_off", "risk_off", "risk_on"],
        vol_21d=[None, 0.03, 0.05, None],
        alpha_combined=[None, 1.0, 2.0, None],
        liquidity_ok=[1, 1, 0, 0],
        ret_1d=0.1,
        target_weight_raw=0.5,
    )
    assert_rows(
        regimes.market_breadth(market),
        (MON, 1, 0, 1, 0, 0.1, 0.5, None, None),
        (TUE, 3, 2 / 3, 1 / 3, 1, 0.1, 0.5, 1.5, 0.04),
    )


def test_signal_rankings(frame):
    alphas = frame(
        ticker=["A", "B", "C"],
        date=FRI,
        fwd_ret_5d=[0.1, 0.2, 0.6],
        alpha_trend=[1.0, 2.0, 3.0],
        alpha_reversion=[1.0, 1.0, 0.0],
        alpha_sentiment=0.0,
        alpha_combined=[2.0, 1.0, 3.0],
    )
    rank_ics = values(research.signal_rank_ic(alphas), "rank_ic", "signal")
    assert rank_ics == pytest.approx([0.5, -math.sqrt(0.75), None, 1])
    assert_rows(
        research.alpha_quintile_returns(alphas),
        (FRI, 1, 1, 1, 0.2, -0.1),
        (FRI, 2, 1, 2, 0.1, -0.2),
        (FRI, 4, 1, 3, 0.6, 0.3),
    )
    candidates = frame(
        ticker=["A", "B", "B", "C"],
        date=[FRI, FRI, NEXT_FRI, NEXT_FRI],
        alpha_combined=[9.0, -1.0, 1.0, 1.0],
        liquidity_ok=[0, 1, 1, 1],
        regime="risk_on",
        target_weight_raw=0.5,
    )
    top_alphas = collect_sorted_tuples(
        research.weekly_top_alphas(candidates), "date", "alpha_rank", "ticker", "is_new"
    )
    assert top_alphas == [
        (FRI, 1, "B", True),
        (NEXT_FRI, 1, "B", False),
        (NEXT_FRI, 2, "C", True),
    ]


def test_news_is_assigned_to_first_close_at_or_after_publication(frame):
    # New York closes at 21:00 UTC in January.
    time_parts = [(5, 21, 0), (5, 21, 1), (6, 12, 0)]
    times = [datetime(2024, 1, *parts, tzinfo=UTC) for parts in time_parts]
    scored = frame(
        date=[FRI, FRI, SATURDAY], published_utc=times, sentiment_score=[1.0, -1.0, 0.0]
    )
    actual = news_impact.next_session_sentiment(frame(date=[FRI, NEXT_MON]), scored)
    assert_rows(actual, ("T", FRI, 1, 1, 1, 0), ("T", NEXT_MON, -0.5, -1, 2, 2))


def test_event_study(frame):
    features = frame(
        ticker=["A", "A", "B"],
        date=[MON, TUE, TUE],
        ret_1d=[0.1, 0.3, 0.1],
        sent_sum=[2.0, 1.0, -1.0],
    )
    actual = news_impact.news_event_study(features)
    assert_rows(actual, ("positive", 0, 1, 0.1, 0), ("positive", 1, 1, 0.3, 0.1))


def test_price_feed_reports(frame):
    raw = frame(
        ingest_seq=list(range(7)),
        ticker=["A", "A", "A", "A", "B", "B", "B"],
        date=[MON, TUE, TUE, FRI, TUE, WED, SATURDAY],
        close=[10.0, 0.0, 10.0, 21.0, 5.0, 5.0, 5.0],
        **dict.fromkeys(["open", "high", "low", "volume"], 1.0),
    )
    rejected = collect_sorted_tuples(
        bar_quality.rejected_bars(raw), "ingest_seq", "reason", "recoverable"
    )
    assert rejected == [(1, "bad_close", True), (2, "duplicate", False)]
    # No ticker has a bar on Thursday, so it is treated as a market holiday.
    assert collect_sorted_tuples(bar_quality.bar_gaps(raw)) == [
        ("A", TUE, WED, 2, 1),
        ("B", FRI, FRI, 1, 0),
    ]
    clean = raw.filter("ingest_seq NOT IN (1, 2)")
    anomalies = collect_sorted_tuples(
        bar_quality.suspect_bars(clean), "ticker", "jump", "weekend"
    )
    assert anomalies == [("A", True, False), ("B", False, True)]
    filled = collect_sorted_tuples(
        bar_quality.forward_fill_panel(clean).filter("ticker = 'A'"), "date", "bar_date"
    )
    assert filled == [(MON, MON), (TUE, MON), (WED, MON), (FRI, FRI)]


def test_news_feed_reports(spark, frame):
    raw = frame(
        ingest_seq=list(range(5)),
        id=["a", "a", None, "", "b"],
        published_utc=["2024-01-01T00:00:00Z"] * 2
        + ["2024-01-02T00:00:00Z"] * 2
        + ["soon"],
        title=[" ", "x", None, "x", "x"],
        description="text",
        loaded_at=datetime(2024, 1, 3, tzinfo=UTC),
    )
    assert collect_sorted_tuples(news_quality.news_quality_report(raw)) == [
        ("T", 5, 1, 1, 1, 2, 1, 0, 1)
    ]

    daily_sentiment = frame(
        date=[MON, WED, THU, SATURDAY], sent_count=[1, 2, 3, 4], sent_sum=0.0
    )
    outcomes = news_quality.unmatched_news(daily_sentiment, frame(date=[WED, NEXT_MON]))
    expected_shares = {
        "outside_history": 0.1,
        "matched": 0.2,
        "no_bar": 0.3,
        "weekend": 0.4,
    }
    assert dict(collect_sorted_tuples(outcomes, "outcome", "share")) == expected_shares

    pages = [(1, "T", 1, "{"), (2, "T", 1, "{}"), (3, "T", 3, '{"next_url": "more"}')]
    parsed = parse_news_pages(table(spark, schemas.NEWS_PAGES, pages))
    audit = news_quality.news_paging_audit(parsed)
    assert collect_sorted_tuples(audit) == [("T", 3, 1, 3, 1, True, False)]
