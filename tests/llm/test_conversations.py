"""Tests that repairs minimize cost, breaking ties by smallest audit string, for any block size.

All chat turns in this file are synthetic test data.
"""

import itertools
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.repairs import find_min_cost_repair, sort_messages, reference_audit
from tests.rows import table, collect_sorted_tuples
from tickloom.errors import InvalidConfig
from tickloom.llm.conversations import audit_repairs, plan_repairs, repaired_turns
from tickloom.llm.tables import materialize
from tickloom.llm.turn_edits import (
    END,
    START,
    EditCosts,
    cheapest_path,
    passage_of,
    summary,
)

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = st.builds(
    EditCosts, st.integers(0, 5), st.integers(0, 9), st.integers(1, 5), st.just(2)
)


def make_messages(kinds: str) -> list[tuple[str, str]]:
    texts = (
        f"{n}{'.' * kind.islower()}" * (kind != "-") for n, kind in enumerate(kinds)
    )
    return list(zip(kinds.lower(), texts))


def make_transitions(kinds: str, costs: EditCosts = EditCosts()) -> list:
    return [passage_of(kind, costs) for kind in kinds + END]


def cost_and_audit(path) -> tuple[int, str]:
    steps = list(path)
    return sum(step.cost for step in steps), "".join(step.audit for step in steps)


def random_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "unknown", "", None]
    suffixes = [".", "!", "?", ". \n\v", "", "…", ".\xa0"]
    texts = [None, "", " \t", *(f"{n}{rng.choice(suffixes)}" for n in range(2 * count))]
    turns = [None, *range(-2, 2 * count)]
    return [
        (rng.choice(turns), rng.choice(roles), rng.choice(texts)) for _ in range(count)
    ]


def test_all_short_conversations_match_reference_cost_and_audit():
    for kinds in (
        "".join(combo)
        for n in range(6)
        for combo in itertools.product("suaxU-", repeat=n)
    ):
        expected = find_min_cost_repair(make_messages(kinds), EditCosts())[:2]
        assert (
            cost_and_audit(cheapest_path(make_transitions(kinds), START, START))
            == expected
        )


@settings(deadline=None, max_examples=200)
@given(st.text("suauaxSUAX-", max_size=40), st.integers(1, 7), COSTS)
def test_block_summaries_yield_reference_edits_for_any_costs(kinds, block_size, costs):
    transitions = make_transitions(kinds, costs)
    blocks = [
        transitions[start : start + block_size]
        for start in range(0, len(transitions), block_size)
    ]
    block_path = cheapest_path(list(map(summary, blocks)), START, START)
    path = (
        step
        for block, block_step in zip(blocks, block_path)
        for step in cheapest_path(block, *block_step[:2])
    )
    assert cost_and_audit(path) == find_min_cost_repair(make_messages(kinds), costs)[:2]


def test_path_search_does_not_allocate_full_cost_table():
    transitions = make_transitions("uaxU" * 1000)
    tracemalloc.start()
    assert sum(1 for _ in cheapest_path(transitions, START, START)) == len(transitions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 24 * len(transitions)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi."),
        (4, "user", "Why"),
        (5, "user"),
    ]
    edits = materialize(
        plan_repairs(table(spark, CONVERSATIONS_SCHEMA, [(7, *row) for row in rows]))
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(edits, "step", "edit", "cost", "turn", "fault")
    ] == [
        ("K", 0, 0, None),
        ("I", 3, None, None),
        ("K", 0, 1, None),
        ("D", 4, 4, "truncated"),
        ("D", 4, 5, "blank"),
    ]
    expected = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", ""),
        (7, 2, "assistant", "Hi."),
    ]
    assert collect_sorted_tuples(repaired_turns(edits)) == expected


@pytest.mark.parametrize("block_rows", [1024, 6])
def test_edge_case_conversations_match_reference(spark, short_segments, block_rows):
    """With small blocks, the longest conversations need segmenting and two levels of summaries."""
    conversations = {n: random_rows(1 + n % 9, n) for n in range(60)}
    conversations[None] = random_rows(150, 1)
    conversations[100] = [(None, "user", "The same again.")] * 90
    conversations[101] = [
        (0, "user", "😀 " * 400_000 + "?"),
        (1, "assistant", " " * 400_000),
    ]
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    colliding_columns = dict.fromkeys(
        ["conversation", "place", "block", "edit", "count"], F.lit("mine")
    )
    input_df = table(spark, CONVERSATIONS_SCHEMA, rows).withColumns(colliding_columns)
    edits = materialize(plan_repairs(input_df, block_rows=block_rows))

    audits = {row[0]: tuple(row[1:]) for row in audit_repairs(edits).collect()}
    assert audits == {
        conv_id: reference_audit(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
    repaired = [
        row[1:]
        for row in collect_sorted_tuples(
            repaired_turns(edits).filter("conv_id IS NULL")
        )
    ]
    expected = find_min_cost_repair(sort_messages(conversations[None]), EditCosts())[2]
    assert repaired == [(turn, *message) for turn, message in enumerate(expected)]


def test_empty_input_has_no_edits_and_zero_insert_cost_is_rejected(spark):
    assert (
        audit_repairs(plan_repairs(table(spark, CONVERSATIONS_SCHEMA, []))).collect()
        == []
    )
    with pytest.raises(InvalidConfig, match="insertion"):
        EditCosts(insert=0)
