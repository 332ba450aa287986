"""Tests for volume-limited fills, round trips and timing skill against hand-computed cases."""

import math
import random
from collections import deque

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.rows import FRIDAY, table, collect_sorted_tuples, values, weekdays
from tickloom.analytics.capacity import capacity_report, daily_fills
from tickloom.analytics.round_trips import round_trip_trades
from tickloom.analytics.skill import rotated_sharpes, timing_skill_test, with_q_values
from tickloom.config import StrategyConfig
from tickloom.operators.ledger import position_ledger
from tickloom.runtime import checkpointed

TARGETS_SCHEMA = (
    "ticker string, date date, close double, ret_1d double, target_weight_raw double,"
    " exec_cost_bps double, dollar_volume double"
)


def test_order_fills_incrementally_on_days_with_volume(spark):
    days = zip(weekdays(6, FRIDAY), [1, 0, 0, 0, 0, 0.1], [2000, 0, 2000, 400, 0, 1e9])
    rows = [
        ("T", day, 1, 0, target_weight, 0, volume)
        for day, target_weight, volume in days
    ]
    fills = checkpointed(
        daily_fills(table(spark, TARGETS_SCHEMA, rows), capitals=[1000, 10])
    )
    large_account = fills.filter("initial_capital = 1000").orderBy("date")
    expected = [
        (0.1, 0.15),
        (0.1, 0.15),
        (0.2, 0.05),
        (0.22, 0.03),
        (0.22, 0.03),
        (0.1, 0),
    ]
    weights = large_account.select("position_weight", "unfilled_weight").collect()
    np.testing.assert_allclose(weights, expected)
    report = collect_sorted_tuples(
        capacity_report(fills), "initial_capital", "unfilled_days", "return_change"
    )
    assert report == [(10, 0, 0), (1000, 5, 0)]


def test_daily_fills_raises_on_invalid_targets(spark):
    with pytest.raises(SparkRuntimeException, match="negative_costs"):
        daily_fills(
            table(spark, TARGETS_SCHEMA, [("T", FRIDAY, 1, 0, 1, -1, 1)])
        ).collect()


def test_round_trips_match_fifo_reference_and_sum_to_net_pnl(spark):
    rng = random.Random(1)
    levels = [0, 0, 0.1, 0.25, 0.5, 0.9]
    rows = [
        ("T", day, 1, rng.gauss(0, 0.02), rng.choice(levels), 20)
        for day in weekdays(200)
    ]
    daily_config = StrategyConfig(rebalance_freq="B")
    ledger = checkpointed(
        position_ledger(table(spark, TARGETS_SCHEMA, rows), daily_config)
    )
    ledger_rows, lots, prev_weight, expected = (
        collect_sorted_tuples(ledger, "date", "position_weight", "nav"),
        deque(),
        0,
        {},
    )
    for day, weight, _ in ledger_rows:
        lots.append([day, max(weight - prev_weight, 0)])
        to_sell = prev_weight - weight
        prev_weight = weight
        while to_sell > 0 and lots:
            expected[lots[0][0], day, False] = matched = min(to_sell, lots[0][1])
            to_sell, lots[0][1] = to_sell - matched, lots[0][1] - matched
            if lots[0][1] == 0:
                lots.popleft()
    expected |= {(day, ledger_rows[-1][0], True): remaining for day, remaining in lots}

    trips = round_trip_trades(ledger).collect()
    actual = {
        (trip.entry_date, trip.exit_date, trip.is_open): trip.weight for trip in trips
    }
    assert actual == pytest.approx(
        {key: size for key, size in expected.items() if size > 1e-9}
    )
    assert sum(trip.gross_pnl - trip.cost for trip in trips) == pytest.approx(
        ledger_rows[-1][2] - 1e5
    )


@pytest.mark.parametrize("noise", [0.02, 1e-9, 0])
def test_rotated_sharpes_match_naive_loop_even_at_low_variance(noise):
    rng = np.random.default_rng(1)
    weights = 0.5 + noise * rng.random(90)
    returns = 0.01 + noise * rng.standard_normal(90)
    strategy_returns = [np.roll(weights, -shift) * returns for shift in range(90)]
    expected = [
        math.sqrt(252) * r.mean() / r.std(ddof=1) if noise else 0
        for r in strategy_returns
    ]
    np.testing.assert_allclose(rotated_sharpes(weights, returns), expected, rtol=1e-9)


def test_timing_skill_is_significant_for_perfect_foresight_but_not_cash(spark):
    returns = np.random.default_rng(2).normal(0, 0.02, 102).tolist()
    days = list(
        zip(weekdays(101), returns, (float(next_ret > 0) for next_ret in returns[1:]))
    )
    rows = [("SEER", *day) for day in days] + [("CASH", *day[:2], 0) for day in days]
    rows += [("SHORT", *day) for day in days[:60]]
    ledger = table(
        spark, "ticker string, date date, ret_1d double, position_weight double", rows
    )
    actual = collect_sorted_tuples(
        timing_skill_test(ledger), "ticker", "n_days", "p_value", "q_value"
    )
    assert actual == [("CASH", 100, 1, 1), ("SEER", 100, 0.01, 0.02)]


def test_segmented_q_values_match_reference(spark, short_segments):
    p_values = np.sort(np.random.default_rng(3).integers(1, 150, 400) / 150) ** 2
    fdr_estimates = p_values * len(p_values) / np.arange(1, len(p_values) + 1)
    actual = with_q_values(table(spark, "p_value double", zip(p_values)))
    expected = np.minimum.accumulate(fdr_estimates[::-1])[::-1]
    np.testing.assert_allclose(values(actual, "q_value", "p_value"), expected)
