"""Approximate maximum inner product search over rows of ``vec_id`` and ``embedding``.

Vectors are indexed with one-bit quantization. The index is partitioned into shards and the queries
into blocks, both of bounded size, and a task processes one (shard, block) tile. It estimates all
inner products from the codes and computes the exact value only where the estimate's upper bound
reaches the query's current top-k threshold. Neither side is broadcast or collected to the driver.

Vectors that are null, empty or all zero, or that contain null or non-finite values, are skipped.
Inner products are undefined across dimensions, so each dimension is searched separately.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FloatType

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import slice_by_size
from tickloom.llm.bit_codes import CODE_SCHEMA, InnerProductEstimator, Quantizer
from tickloom.llm.leaders import TopKCollector, top_k_per_query, growing_slices
from tickloom.llm.tables import bounded_sample, materialize, with_struct_fields
from tickloom.runtime import broadcast_if_small, spread

_TILE_KEYS = ["dimension", "shard", "block"]
_RESULTS_SCHEMA = pa.schema(
    {"query": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
# Each vector counts as at least this many values, so one limit bounds both row and value counts.
_MIN_LOAD = 64
_VALUES_AT_ONCE = 1 << 15
_ESTIMATES_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` with their codes, and the quantizer for the most common dimension."""

    rows: DataFrame
    quantizer: Quantizer


@dataclass(frozen=True)
class RerankConfig:
    """Settings for candidate reranking and tile size.

    A vector is reranked unless its estimate is more than ``deviations`` standard deviations below
    the top-k threshold. At 2.5, fewer than 1 in 160 true neighbours are missed. A task's shard and
    query block are each limited to about ``tile_values`` values.
    """

    deviations: float = 2.5
    tile_values: int = 4 << 20


def build_index(
    vectors: DataFrame, cells: int = 64, sample_values: int = 1 << 20, seed: int = 0
) -> VectorIndex:
    """Build an index by encoding every valid row, including duplicates. Other columns are ignored.

    Only the centroids are fitted on a sample, capped at ``sample_values`` values or one vector.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = (
        valid_df.groupBy("dimension").count().orderBy(F.desc("count"), "dimension")
    )
    quantizer = Quantizer(np.zeros((1, 0)), seed)
    if most_common := dimension_counts.first():
        training_df = valid_df.where(F.col("dimension") == most_common.dimension)
        sample = bounded_sample(
            training_df, max(sample_values // most_common.dimension, 1)
        ).toArrow()
        if sample:
            quantizer = Quantizer.fit(
                _to_matrix(sample["embedding"].combine_chunks()), cells, seed
            )

    def encode(embeddings: pa.Array) -> pa.Array:
        sizes = embeddings.value_lengths().to_numpy()
        order = np.argsort(sizes, kind="stable")
        codes = []
        for indices in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            dim_quantizer = _get_quantizer(sizes[indices[0]], quantizer)
            for chunk in slice_by_size(sizes[indices], _VALUES_AT_ONCE):
                codes.append(
                    dim_quantizer.encode(_to_matrix(embeddings.take(indices[chunk])))
                )
        return pa.concat_arrays(codes).take(np.argsort(order))

    encoded_df = with_struct_fields(
        valid_df, F.arrow_udf(encode, CODE_SCHEMA)("embedding")
    )
    index_df = encoded_df.withColumn("entry", F.monotonically_increasing_id())
    return VectorIndex(materialize(index_df), quantizer)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    config: RerankConfig = RerankConfig(),
) -> DataFrame:
    """Find up to ``k`` nearest neighbours per query, excluding rows with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product of the original vectors. Ties are broken by ascending ``vec_id``, nulls last. Null ids
    never count as self-matches. Identical queries are deduplicated, different vectors with the same
    id are ranked separately, and the result is empty if either input is empty.
    """
    if k < 1:
        raise InvalidConfig("k must be at least 1")
    quantizer = index.quantizer

    def count_partitions(min_partitions: int) -> Column:
        total_values = F.sum(F.greatest("dimension", F.lit(_MIN_LOAD)))
        return F.greatest(
            F.ceil(total_values / config.tile_values), F.lit(min_partitions)
        )

    def assign_tiles(
        df: DataFrame, key: str, partition_col: str, replica_col: str
    ) -> DataFrame:
        assigned_df = df.join(grid, "dimension").withColumn(
            partition_col, F.pmod(F.xxhash64(key), f"{partition_col}s")
        )
        replicated_df = assigned_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return replicated_df.drop("entry", "shards", "blocks")

    def search(tile: pa.Table) -> pa.Table:
        dim_quantizer = _get_quantizer(tile["dimension"][0].as_py(), quantizer)
        return _search_tile(tile, dim_quantizer, k, config.deviations)

    unique_queries = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_counts = index.rows.groupBy("dimension").agg(
        count_partitions(parallelism).alias("shards")
    )
    block_counts = unique_queries.groupBy("dimension").agg(
        count_partitions(1).alias("blocks")
    )
    grid = broadcast_if_small(materialize(shard_counts.join(block_counts, "dimension")))
    tiles = assign_tiles(index.rows, "entry", "shard", "block").unionByName(
        assign_tiles(unique_queries, "query", "block", "shard"),
        allowMissingColumns=True,
    )
    grouped = spread(tiles, *_TILE_KEYS).groupBy(_TILE_KEYS)
    top_k_df = top_k_per_query(
        grouped.applyInArrow(search, from_arrow_schema(_RESULTS_SCHEMA)), k
    )
    query_ids = broadcast_if_small(
        unique_queries.select("query", F.col("vec_id").alias("query_id"))
    )
    joined_df = top_k_df.join(query_ids, "query")
    return joined_df.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the id, embedding and ``dimension`` of each valid vector."""
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    # With no match, array_contains returns null if the array has a null. NaN sorts above infinity.
    is_valid = (
        ~F.array_contains(embedding, math.inf) & (max_abs > 0) & (max_abs < math.inf)
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long"), embedding, F.size(embedding).alias("dimension")
    )


def _get_quantizer(dimension: int, fitted: Quantizer) -> Quantizer:
    """Return ``fitted`` if its dimension matches, else a quantizer centred on the origin."""
    dimension_matches = fitted.centroids.shape[1] == dimension
    return (
        fitted
        if dimension_matches
        else Quantizer(np.zeros((1, dimension)), fitted.seed)
    )


def _search_tile(
    tile: pa.Table, quantizer: Quantizer, k: int, deviations: float
) -> pa.Table:
    """Return the top ``k`` results within one shard for each query in a block."""
    (rows,) = tile.sort_by("vec_id").combine_chunks().to_batches()
    block = rows.filter(rows["query"].is_valid())
    shard = rows.filter(rows["query"].is_null())
    shard = shard.append_column("place", pa.array(np.arange(len(shard))))
    batch_size = max(_VALUES_AT_ONCE // max(quantizer.centroids.shape[1], _MIN_LOAD), 1)
    results = []
    for queries in growing_slices([block] if shard else [], batch_size, batch_size):
        query_matrix = _to_matrix(queries["embedding"])
        top_k = TopKCollector(len(queries), k, -np.inf)
        estimator = InnerProductEstimator(quantizer, query_matrix)
        for candidates in growing_slices(
            [shard], k, min(_ESTIMATES_AT_ONCE // batch_size, 16 * batch_size)
        ):
            # Negate the comparison so that an overflowed bound does not prune any candidates.
            row_idx, query_idx = np.nonzero(
                ~(estimator.estimates(candidates, deviations) < top_k.bars)
            )
            scores = _inner_products(
                _to_matrix(candidates["embedding"]), row_idx, query_matrix, query_idx
            )
            # The shard is sorted by id, so a later row equal to the threshold loses the tie-break.
            accepted = np.flatnonzero(scores > top_k.bars[query_idx])
            vec_ids = candidates["vec_id"].take(row_idx[accepted])
            query_ids = queries["vec_id"].take(query_idx[accepted])
            accepted = accepted[
                np.asarray(pc.not_equal(vec_ids, query_ids).fill_null(True))
            ]
            top_k.offer(
                query_idx[accepted],
                candidates["place"].take(row_idx[accepted]),
                scores[accepted],
            )
        results.append(
            _rescore(top_k.results(pa.array(range(len(queries)))), queries, shard)
        )
    return pa.Table.from_batches(results, _RESULTS_SCHEMA)


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs in cache-sized chunks."""
    products = np.empty(len(left_rows))
    step = max(_VALUES_AT_ONCE // left.shape[1], 1)
    for chunk in (
        slice(start, start + step) for start in range(0, len(products), step)
    ):
        products[chunk] = np.vecdot(
            left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products


def _rescore(
    top_k: pa.RecordBatch, queries: pa.RecordBatch, shard: pa.RecordBatch
) -> pa.RecordBatch:
    """Recompute scores with a fixed summation order, so that equal vectors tie on any machine."""
    query_rows = queries.take(top_k["query"])
    neighbours = shard.take(top_k["id"])
    terms = (
        _to_matrix(query_rows["embedding"]) * _to_matrix(neighbours["embedding"])
        if top_k
        else np.zeros((0, 1))
    )
    return pa.record_batch(
        [query_rows["query"], neighbours["vec_id"], terms.cumsum(1)[:, -1]],
        _RESULTS_SCHEMA,
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
