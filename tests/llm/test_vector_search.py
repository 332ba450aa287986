"""Tests for one-bit quantization error bounds and vector search recall against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import table, collect_sorted_tuples
from tickloom.llm import vector_search
from tickloom.llm.bit_codes import InnerProductEstimator, Quantizer
from tickloom.llm.vector_search import RerankConfig, build_index, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int, dimension: int, seed: int = 0) -> np.ndarray:
    """Generate vectors of varying norm around ten centroids, exactly representable as float32."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((10, dimension))[rng.integers(10, size=count)]
    scales = rng.uniform(0.5, 2, (count, 1))
    return (
        (scales * (centroids + rng.standard_normal(centroids.shape)))
        .astype("f4")
        .astype(float)
    )


def brute_force_top_k(rows, queries, k):
    def is_valid(vector):
        return (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    candidates = [
        (vec_id, np.array(vector, "f4")) for vec_id, vector in rows if is_valid(vector)
    ]
    for query_id, query in {
        (qid, tuple(vector)) for qid, vector in queries if is_valid(vector)
    }:
        query_vector = np.array(query, "f4").astype(float)
        scored = [
            (-(query_vector * vector).cumsum()[-1], vec_id is None, vec_id or 0, vec_id)
            for vec_id, vector in candidates
            if len(vector) == len(query) and (vec_id is None or vec_id != query_id)
        ]
        for rank, (score, *_, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("dimension", [1, 64, 100])
def test_rotation_preserves_inner_products(dimension):
    vectors = make_clustered_vectors(20, dimension)
    rotated = Quantizer(np.zeros((1, dimension))).rotated(vectors)
    assert rotated.shape[1] % 64 == 0
    np.testing.assert_allclose(rotated @ rotated.T, vectors @ vectors.T, atol=1e-9)


@pytest.mark.parametrize(
    "vectors",
    [make_clustered_vectors(1500, 64), make_clustered_vectors(1500, 200), np.eye(300)],
)
def test_estimates_are_unbiased_and_within_error_bounds(vectors):
    quantizer = Quantizer.fit(vectors[:100], 10)
    codes = pa.RecordBatch.from_struct_array(quantizer.encode(vectors[100:]))
    assert len(codes["bits"][0].as_py()) == 8 * math.ceil(vectors.shape[1] / 64)
    estimator = InnerProductEstimator(quantizer, vectors[:100])
    exact = vectors[100:] @ vectors[:100].T
    estimates = estimator.estimates(codes)
    errors = (estimates - exact) / (estimator.estimates(codes, 1.0) - estimates)
    assert abs(errors.mean()) < 0.05 and 0.9 < errors.std() < 1.05
    assert np.mean(exact > estimator.estimates(codes, 2.5)) < 1 / 130


def test_error_bounds_prune_most_exact_inner_products(monkeypatch):
    vectors = make_clustered_vectors(4000, 128)
    original_fn = vector_search._inner_products
    batch_sizes = []
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda *args: batch_sizes.append(len(args[1])) or original_fn(*args),
    )
    quantizer = Quantizer.fit(vectors, 16)
    tile = pa.Table.from_struct_array(quantizer.encode(vectors))
    queries = pa.array(np.arange(4000), mask=np.arange(4000) >= 50)
    for name, column in [
        ("vec_id", range(4000)),
        ("embedding", list(vectors)),
        ("query", queries),
    ]:
        tile = tile.append_column(name, pa.array(column))
    assert len(vector_search._search_tile(tile, quantizer, 20, 2.5)) == 50 * 20
    assert sum(batch_sizes) < 0.1 * 50 * 3950


@pytest.mark.parametrize("tile_values", [RerankConfig().tile_values, 3000])
def test_recall_against_brute_force_with_single_or_multiple_tiles(spark, tile_values):
    rows = list(enumerate(make_clustered_vectors(1500, 64).tolist()))
    vectors = table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors, sample_values=64 * 300)
    queries = vectors.filter("vec_id % 20 = 0")
    actual = collect_sorted_tuples(
        nearest_neighbours(index, queries, 20, RerankConfig(tile_values=tile_values))
    )
    expected = list(brute_force_top_k(rows, rows[::20], 20))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    ground_truth = {(query_id, *rest) for query_id, _, *rest in expected}
    assert (
        np.mean([(query_id, *rest) in ground_truth for query_id, _, *rest in actual])
        >= 0.99
    )


def test_edge_case_rows_match_brute_force(spark):
    duplicate = [0.1, 0.7, -0.3]
    high_dim = make_clustered_vectors(2, 20_000).tolist()
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, -math.inf],
    ]
    valid = [
        [3e38, 3e38, 0.0],
        [1e-40, 0.0, 0.0],
        [-1.0, -1.0, 2.0],
        [2.0],
        [-3.0],
        [1.0] * 9,
    ]
    rows = [
        *reversed(list(enumerate([*[duplicate] * 40, *invalid, *valid, *high_dim])))
    ]
    rows += [(None, duplicate), (None, [5.0]), (2, duplicate), (3, [0.0, 9.0, 0.0])]
    conflicting_cols = dict.fromkeys(
        ["query", "dimension", "score", "bits", "rank"], F.lit("mine")
    )
    vectors = table(spark, VECTORS_SCHEMA, rows).withColumns(conflicting_cols)
    neighbours_df = nearest_neighbours(
        build_index(vectors, cells=4), vectors, 5, RerankConfig(8.0)
    )
    assert Counter(collect_sorted_tuples(neighbours_df)) == Counter(
        brute_force_top_k(rows, rows, 5)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert nearest_neighbours(build_index(single_row_df), empty_df).collect() == []
