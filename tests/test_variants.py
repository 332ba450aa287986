"""Multi-variant backtests aggregate each row once and scale partitions with the variant count."""

import math
import random
import re
import statistics

import pytest

from tests.plans import explain_plan
from tests.rows import table
from tickloom.queries import backtests, research
from tickloom.sources.inputs import Inputs


def max_shuffle_partitions(df) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\(ticker#\d+, (\d+)\)", explain_plan(df)))
    )


@pytest.mark.parametrize(
    "query", [research.walk_forward_config_choice, research.parameter_sweep]
)
def test_sweep_scales_partition_count_not_partition_size(
    large, sample_dir, monkeypatch, query
):
    monkeypatch.setattr("tickloom.runtime.ROWS_PER_TASK", 5_000)
    assert max_shuffle_partitions(query(large, sample_dir)) >= 24


def test_cost_scenarios_are_partitioned_for_all_twelve_ledgers(
    large, sample_dir, monkeypatch
):
    monkeypatch.setattr("tickloom.runtime.ROWS_PER_TASK", 5_000)
    min_partitions = 12 * Inputs(large, sample_dir).target_feed().count() / 5_000
    assert (
        max_shuffle_partitions(backtests.cost_sensitivity(large, sample_dir))
        >= min_partitions
        > 8
    )
