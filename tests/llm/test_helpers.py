"""Tests for the utilities shared by the corpus operators."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plans import explain_plan
from tests.rows import table, collect_sorted_tuples
from tickloom.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    slice_by_size,
    align_batches_to_groups,
)
from tickloom.llm.graphs import _large_star, _small_star, connected_components
from tickloom.llm.tables import bounded_sample, min_count_thresholds
from tickloom.llm.words import hash_words


def test_slices_respect_size_limit_except_for_oversized_items():
    slices = slice_by_size(np.array([2, 3, 9, 0, 1, 5]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_aligned_batches_preserve_rows_without_splitting_groups(keys, batch_size):
    batches = [
        pa.record_batch({"key": batch_keys})
        for batch_keys in itertools.batched(sorted(keys), batch_size)
    ]
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in aligned) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.text("aAbé\0. \n", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["sliced off", *texts])[1:])
    words_per_text = [text.lower().encode().split() for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = sum(words_per_text, [])
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_arrow_batch_size_is_limited_unless_set_in_session(spark):
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), len(texts)))

    def get_max_batch_rows(session) -> int:
        limit_arrow_batch_size(session)
        text = F.rpad(F.col("id").cast("string"), BATCH_BYTES // 10, "x")
        sizes = session.range(30, numPartitions=1).select(
            F.arrow_udf(count_batch_rows, "long")(text)
        )
        return max(collect_sorted_tuples(sizes))[0]

    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, str(8 * BATCH_BYTES))
    assert get_max_batch_rows(spark.newSession()) <= 11
    assert get_max_batch_rows(configured_session) == 30


def test_sample_is_bounded_and_independent_of_row_order(spark):
    sample = collect_sorted_tuples(bounded_sample(spark.range(5000), 500))
    assert len(sample) == 500
    assert sample == collect_sorted_tuples(
        bounded_sample(spark.range(4999, -1, -1, 3), 500)
    )


def test_min_count_thresholds_keep_each_group_within_quota(spark):
    rows = [("many", n) for n in (1, 1, 2, 3, 9)] + [("few", 1)]
    counts = table(spark, "name string, n long", rows)
    assert min_count_thresholds(counts, F.col("name"), 4) == {"many": 3, "few": 1}


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((150, n) for n in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    components = connected_components(table(spark, "src long, dst long", edges + edges))
    assert collect_sorted_tuples(components) == [(n, 0) for n in range(1, 24)] + [
        (n, 100) for n in range(101, 200)
    ]


def test_high_degree_node_triggers_skew_join(skewed):
    node = F.xxhash64("id")
    neighbor = F.when(F.col("id") % 2 == 0, 0).otherwise(F.xxhash64(node))
    edges = skewed.range(8000, numPartitions=4).select(node, neighbor)
    for result in (
        _large_star(edges.toDF("high", "low")),
        _small_star(edges.toDF("low", "high")),
    ):
        result.collect()
        assert "skew=true" in explain_plan(result, "simple")
