"""Test the shared-capital portfolio of all tickers against hand-calculated values."""

from datetime import timedelta

import pytest

from tests.compare import assert_same_rows
from tests.rows import FRIDAY, table, collect_sorted_tuples, values, weekdays
from tickloom import schemas
from tickloom.operators.ledger import position_ledger
from tickloom.operators.metrics import METRICS
from tickloom.plans.stages import store_portfolio
from tickloom.sources import workspace as datasets

ACCOUNTS_SCHEMA = "ticker string, date date, ret_1d double, position_weight double, exec_cost_bps double"


def test_positions_are_scaled_held_over_gaps_and_liquidated_after_delisting(
    spark, workspace
):
    monday, friday, next_monday = (FRIDAY + timedelta(days) for days in (3, 7, 10))
    rows = [
        *[("GONE", FRIDAY, 0.5, 1.0, 100), ("GONE", monday, 0.1, 1.0, 200)],
        *[("GAP", FRIDAY, 0.5, 0.5, 100), ("GAP", next_monday, 0.2, 0.5, 900)],
        *[("FULL", FRIDAY, 0.5, 0.5, 100), ("FULL", friday, 0.0, 0.25, 100)],
    ]
    portfolio = store_portfolio(workspace, table(spark, ACCOUNTS_SCHEMA, rows))
    weights = workspace.read(datasets.PORTFOLIO_WEIGHTS)
    assert values(weights, "weight", "date", "ticker") == [
        0.25,
        0.25,
        0.5,
        0.25,
        0.5,
        0,
    ]
    daily_stats = [
        row[1:]
        for row in collect_sorted_tuples(
            portfolio, "date", "n_holdings", "gross_weight", "turnover"
        )
    ]
    assert daily_stats == [(3, 1, 1), (3, 1, 0), (2, 0.75, 0.75), (2, 0.75, 0)]
    expected_navs = [99_000, 103_950, 102_650.625, 112_915.6875]
    assert values(portfolio, "nav", "date") == pytest.approx(expected_navs)
    metrics = (
        spark.read.json(workspace.path(datasets.PORTFOLIO_METRICS)).first().asDict()
    )
    assert metrics.keys() == set(METRICS) and metrics["total_cost"] == pytest.approx(
        2299.375
    )


def test_single_ticker_portfolio_matches_position_ledger(spark, workspace):
    rows = [(seq, "T", day, 1, 0.01, 0.6, 20) for seq, day in enumerate(weekdays(18))]
    ledger = position_ledger(table(spark, schemas.TARGET_FEED, rows))
    columns = ["date", "nav", "turnover", "trade_cost", "strategy_ret_1d"]
    assert_same_rows(
        store_portfolio(workspace, ledger).select(columns), ledger.select(columns)
    )
