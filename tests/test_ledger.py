"""Tests for target validation, the position ledger and performance metrics."""

from datetime import date
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import FRIDAY, table, collect_sorted_tuples, values, weekdays
from tickloom import schemas
from tickloom.config import StrategyConfig
from tickloom.errors import InvalidTargets
from tickloom.operators.ledger import position_ledger
from tickloom.operators.metrics import format_metrics_summary, performance_metrics
from tickloom.operators.validation import (
    filter_valid_targets,
    assert_valid_targets,
    run_sanity_checks,
)
from tickloom.plans.strategy import Strategy
from tickloom.queries.common import default_strategy
from tickloom.runtime import checkpointed


def make_targets(spark, rows, ticker="T", close=10.0, cost=20.0):
    """Build targets from (date, return, target weight) tuples given in ingestion order."""
    records = [
        (seq, ticker, day, close, *rest, cost) for seq, (day, *rest) in enumerate(rows)
    ]
    return table(spark, schemas.TARGET_FEED, records)


def test_ledger_matches_hand_calculated_values(spark):
    # The turnover cap binds on the first Friday. Friday the 17th has no row, so the last target is not traded.
    days = [date(2025, 1, day) for day in (2, 3, 6, 10, 20)]
    rows = zip(
        days, [0.01, 0.02, 0.04, -0.02, 0.01], [0.6, 0.6, 0.6, 0.1, 0.9], strict=True
    )
    ledger = position_ledger(make_targets(spark, rows))
    actual = collect_sorted_tuples(
        ledger, "date", "position_weight", "turnover", "trade_cost", "nav"
    )
    expected = [
        (0.0, 0.0, 0.0, 100000.0),
        (0.25, 0.25, 50.0, 99950.0),
        (0.25, 0.0, 0.0, 100949.5),
        (0.1, 0.15, 30.133426, 100414.619074),
        (0.1, 0.0, 0.0, 100515.033693),
    ]
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=0, atol=1e-6)


def test_rebalance_schedule_capital_and_turnover_cap_are_configurable(spark):
    config = StrategyConfig(rebalance_freq="B", initial_capital=10, max_turnover=0.4)
    ledger = position_ledger(
        make_targets(spark, [(day, 0, 1) for day in weekdays(3)], cost=0.0), config
    )
    assert collect_sorted_tuples(ledger, "position_weight", "nav") == [
        (0.4, 10.0),
        (0.8, 10.0),
        (1.0, 10.0),
    ]


def test_ledger_can_be_rebuilt_with_different_config(spark):
    targets = make_targets(spark, [(day, 0.01, 1.0) for day in weekdays(7)])
    daily_config = StrategyConfig(rebalance_freq="B")
    rebuilt_df = position_ledger(position_ledger(targets), daily_config)
    assert_same_rows(rebuilt_df, position_ledger(targets, daily_config))


def test_path_dependent_weights_are_exact_across_segments(spark, short_segments):
    targets = filter_valid_targets(
        make_targets(spark, [(FRIDAY, 0.0, 1.0)] * 4 * short_segments)
    )
    ledger = position_ledger(targets, StrategyConfig(max_turnover=2**-10))
    expected = [step * 2**-10 for step in range(1, 4 * short_segments + 1)]
    assert values(ledger, "position_weight", "ingest_seq") == expected


@pytest.mark.parametrize(("segments_per_leg", "most_passes"), [(100, 4), (8, 7)])
def test_long_segment_chain_is_processed_in_batches(
    spark, short_segments, monkeypatch, segments_per_leg, most_passes
):
    """Alternating targets keep the weight dependent on its initial value; constant ones make it converge."""
    checkpoint_spy = Mock(wraps=checkpointed)
    monkeypatch.setattr("tickloom.operators.ledger.checkpointed", checkpoint_spy)
    monkeypatch.setattr("tickloom.operators.ledger.SEGMENTS_PER_LEG", segments_per_leg)
    target_weights = (
        [0.1]
        + [1.0, 0.0] * 6 * short_segments
        + [0.6] * 9
        + [1.0, 0.0] * 2 * short_segments
    )
    ledger = position_ledger(
        filter_valid_targets(
            make_targets(spark, [(FRIDAY, 0.0, target) for target in target_weights])
        )
    )
    expected = accumulate(
        target_weights,
        lambda weight, target: min(max(target, weight - 0.25), weight + 0.25),
    )
    assert values(ledger, "position_weight", "ingest_seq") == list(expected)
    assert checkpoint_spy.call_count <= most_passes


def test_metrics_for_idle_and_single_row_accounts(spark):
    idle_targets = make_targets(
        spark, [(day, 0.01, 0.0) for day in weekdays(9)], "IDLE"
    )
    metrics = performance_metrics(
        position_ledger(idle_targets.union(make_targets(spark, [(FRIDAY, 0.1, 1.0)])))
    )
    assert collect_sorted_tuples(
        metrics, "ticker", "total_return", "sharpe", "final_nav"
    ) == [
        ("IDLE", 0.0, 0.0, 100000.0),
        ("T", 0.0, None, 99950.0),
    ]
    lines = format_metrics_summary(metrics).filter(F.col("line_no") == 4)
    assert values(lines, "line", "ticker") == ["sharpe: 0.0000", "sharpe: nan"]


def test_validation_error_lists_missing_columns(spark):
    with pytest.raises(InvalidTargets, match="close, exec_cost_bps"):
        run_sanity_checks(make_targets(spark, []).drop("close", "exec_cost_bps"))


def test_strict_checks_raise_on_first_violation(spark):
    reversed_rows = [(day, 0.0, 0.0) for day in reversed(weekdays(2))]
    run_sanity_checks(
        make_targets(spark, reversed_rows).drop("ingest_seq"), strict=True
    )
    with pytest.raises(InvalidTargets, match="'T' have decreasing_dates"):
        run_sanity_checks(make_targets(spark, reversed_rows, close=0.0), strict=True)


def test_assert_valid_targets_rejects_invalid_targets_at_execution(spark):
    targets = assert_valid_targets(make_targets(spark, [(FRIDAY, 0.0, 0.0)], cost=-1.0))
    with pytest.raises(SparkRuntimeException, match="'T' have negative_costs"):
        position_ledger(targets).collect()


def test_account_is_independent_of_future_rows_and_other_tickers(spark, awkward_dir):
    full_strategy = default_strategy(spark, awkward_dir)
    is_ticker_a = F.col("ticker") == "A"
    before_cutoff = F.col("date") < date(2022, 6, 1)
    subset_strategy = Strategy(
        full_strategy.raw_bars.filter(is_ticker_a & before_cutoff),
        full_strategy.raw_news.filter(is_ticker_a),
        full_strategy.classifier,
    )
    assert_same_rows(
        subset_strategy.ledger(),
        full_strategy.ledger().filter(is_ticker_a & before_cutoff),
    )
