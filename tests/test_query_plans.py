"""Test the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tests.plans import explain_plan, nodes
from tests.rows import config_table
from tickloom.analytics.sweeps import parameter_sweep
from tickloom.operators.sentiment import aggregate_daily_sentiment
from tickloom.plans import stages
from tickloom.queries import backtests, research, steps, strategy
from tickloom.queries.common import default_strategy
from tickloom.sources.workspace import SCORED_NEWS, SCORED_NEWS_CSV

JIT_LIMIT = 8_000
"""Bytecode size above which the JVM interprets a method instead of JIT-compiling it."""


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (strategy.strategy_metrics, 4),
        (research.parameter_sweep, 4),
        (research.signal_ablation, 4),
        (backtests.tearsheet_series, 1),
        (backtests.cost_sensitivity, 1),
        (backtests.drawdown_episodes, 1),
    ],
)
def test_all_steps_share_one_shuffle_by_ticker(large, sample_dir, query, shuffles):
    assert len(nodes(explain_plan(query(large, sample_dir)), "Exchange")) == shuffles


def test_only_classifier_runs_in_python_and_no_text_is_shuffled(large, sample_dir):
    plan = explain_plan(strategy.strategy_metrics(large, sample_dir))
    assert len(nodes(plan, r"\w*(?:Python|Pandas|Arrow)\w*")) == 1
    assert not re.search("title|description", "".join(nodes(plan, "Exchange")))
    assert not re.search(
        "article_url|publisher|loaded_at", "".join(nodes(plan, "Scan"))
    )


@pytest.mark.parametrize(
    ("query", "combiner"),
    [
        (steps.dedup_bars, "partial_min_by"),
        (steps.dedup_news, "row_number(), 1, Partial"),
    ],
)
def test_partial_deduplication_runs_before_shuffle(large, sample_dir, query, combiner):
    map_side_plan = explain_plan(query(large, sample_dir), "simple").split("Exchange")[
        1
    ]
    assert combiner in map_side_plan


def test_ticker_filter_is_pushed_down_to_both_scans(large, sample_dir):
    filtered_df = strategy.strategy_metrics(large, sample_dir).where(
        F.col("ticker") == "T"
    )
    scans = nodes(explain_plan(filtered_df), "Scan")
    assert len(scans) == 2 and all("EqualTo(ticker,T)" in scan for scan in scans)


def test_sweep_plan_is_independent_of_lookback_set_count(large, sample_dir):
    features = default_strategy(large, sample_dir).features()
    node_counts = []
    for n_sets in (5, 200):
        overrides = [{"z_window": 2 + n, "vol_lookback": 2 + n} for n in range(n_sets)]
        configs = config_table(large, overrides)
        plan = explain_plan(parameter_sweep(features, configs))
        node_counts.append(
            [len(nodes(plan, name)) for name in ("Window", "Sort", "Project")]
        )
    assert node_counts[0] == node_counts[1]


def test_weekly_top_alphas_applies_partial_limit_before_shuffle(large, sample_dir):
    limits = nodes(
        explain_plan(research.weekly_top_alphas(large, sample_dir)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize(
    "query",
    [strategy.strategy_metrics, research.parameter_sweep, research.weekly_top_alphas],
)
def test_generated_methods_stay_below_jit_limit(large, sample_dir, query):
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(query(large, sample_dir), "codegen")
    )
    assert max(map(int, sizes)) < JIT_LIMIT
