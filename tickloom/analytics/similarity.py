"""Approximate similarity join on ticker returns using locality-sensitive hashing (LSH).

Each ticker's returns are reduced to the signs of random projections (Charikar's SimHash): two
tickers differ in a bit with probability angle / pi. Tickers that match on all bits of a band hash
to the same bucket, and become candidates if their full signatures are also close in Hamming
distance. Candidates are partitioned into blocks, and two blocks that share a candidate pair are
compared with one matrix multiplication. This avoids comparing all pairs.
"""

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tickloom.operators.series import Series, get_max_series_rows, running_count
from tickloom.runtime import checkpointed

MISS_RATE = 0.001
"""Target false negative rate for a pair exactly at the threshold. Sets the number of LSH bands."""

TILE_SIZE = 1_000
"""Number of tickers per side of the tiles that large buckets are split into for comparison."""

_SIGNATURE_WORDS = 16
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
_PAIRS_SCHEMA = "ticker_a string, ticker_b string, similarity double, shared_days long"


def approx_similar_tickers(
    panel: DataFrame,
    threshold: float = 0.8,
    min_rows: int = 60,
    seed: int = 0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find ticker pairs whose daily log returns have a cosine similarity of at least ``threshold``.

    Missing dates count as a return of 0. A few pairs may be missed, but returned values are exact.
    """
    daily_returns = F.collect_list(
        F.struct(F.unix_date("date").alias("day"), "logret_1d")
    ).alias("days")
    vectors = checkpointed(
        panel.groupBy("ticker")
        .agg(daily_returns, F.bool_or(F.col("logret_1d") != 0).alias("moves"))
        .filter((F.size("days") >= min_rows) & F.col("moves"))
        .select("ticker", "days", _signature(F.col("days"), seed).alias("signature"))
    )
    bit_flip_prob = math.acos(threshold) / math.pi
    pairs = _find_candidate_pairs(
        vectors.select("ticker", "signature"), bit_flip_prob, seed, tile_size
    )
    tiles = _tiles(checkpointed(pairs), vectors.drop("signature"), tile_size).groupBy(
        "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _similar_pairs(tile, threshold), _PAIRS_SCHEMA
    )


def _to_dense_returns(
    histories: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct days, a dense history-by-day return matrix and its presence mask."""
    days, returns = (field.to_numpy() for field in histories.flatten().flatten())
    unique_days, day_index = np.unique(days, return_inverse=True)
    matrix, has_row = np.zeros((2, len(histories), len(unique_days)))
    indices = histories.value_parent_indices().to_numpy(), day_index
    matrix[indices], has_row[indices] = returns, 1
    return unique_days, matrix, has_row


def _signature(daily_returns: Column, seed: int) -> Column:
    @F.arrow_udf(ArrayType(LongType()))
    def compute_simhash(vectors: pa.Array) -> pa.Array:
        unique_days, matrix, _ = _to_dense_returns(vectors)
        # Seed by day so that every task generates the same projections without a broadcast.
        generators = (
            np.random.default_rng([seed, day]) for day in unique_days.astype(np.uint32)
        )
        projections = np.array(
            [generator.standard_normal(_SIGNATURE_BITS) for generator in generators]
        )
        words = np.packbits(matrix @ projections > 0, axis=1).view(np.int64)
        return pa.array(words.tolist(), pa.list_(pa.int64()))

    return compute_simhash(daily_returns)


def _tiles(pairs: DataFrame, vectors: DataFrame, tile_size: int) -> DataFrame:
    """Return the vectors for each block pair (``low``, ``high``) that contains a candidate pair.

    Tickers are blocked by the smallest ticker in their candidate pairs, and large blocks are split
    by hash. Each vector is thus replicated once per block in its cluster, not once per candidate.
    """
    pair_members = pairs.withColumn(
        "ticker", F.explode(F.array("ticker_a", "ticker_b"))
    )
    anchors = pair_members.groupBy("ticker").agg(F.min("ticker_a").alias("anchor"))
    block_counts = anchors.groupBy("anchor").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    block_id = F.xxhash64("anchor", F.pmod(F.hash("ticker"), "parts")).alias("block")
    blocks = checkpointed(
        anchors.join(block_counts, "anchor").select("ticker", block_id)
    )
    for side in "ab":
        pairs = pairs.join(blocks.toDF(f"ticker_{side}", side), f"ticker_{side}")
    return (
        pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
        .join(blocks, "block")
        .join(vectors, "ticker")
    )


def _similar_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return exact cosine similarity and shared day count for a tile's pairs meeting ``threshold``."""
    tile = tile.sort_by("ticker")
    _, returns, has_row = _to_dense_returns(tile["days"].combine_chunks())
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    block_ids = tile["block"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    similarities = unit_vectors[low_idx] @ unit_vectors[high_idx].T
    shared_days = has_row[low_idx] @ has_row[high_idx].T
    is_unique_pair = (block_ids[low_idx, None] != block_ids[high_idx]) | (
        low_idx[:, None] < high_idx
    )
    matches = np.nonzero(is_unique_pair & (similarities >= threshold))
    a_idx, b_idx = np.sort([low_idx[matches[0]], high_idx[matches[1]]], axis=0)
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(a_idx),
            "ticker_b": tile["ticker"].take(b_idx),
            "similarity": similarities[matches],
            "shared_days": shared_days[matches].astype(np.int64),
        }
    )


def _lsh_band_masks(ticker_count: int, bit_flip_prob: float, seed: int) -> Column:
    """Build enough LSH band bitmasks to meet ``MISS_RATE``, each wide enough to keep buckets small."""
    bits_per_band = max(ticker_count, 64).bit_length() + 2
    band_count = math.ceil(-math.log(MISS_RATE) / (1 - bit_flip_prob) ** bits_per_band)
    selected_bits = np.tile(np.arange(_SIGNATURE_BITS) < bits_per_band, (band_count, 1))
    masks = np.packbits(
        np.random.default_rng(seed).permuted(selected_bits, axis=1), axis=1
    ).view(np.int64)
    return F.from_json(
        F.lit(json.dumps(masks.tolist())), ArrayType(ArrayType(LongType()))
    )


def _find_candidate_pairs(
    signatures: DataFrame, bit_flip_prob: float, seed: int, tile_size: int
) -> DataFrame:
    """Return distinct ticker pairs that share an LSH bucket and are close in Hamming distance."""
    ticker_count = signatures.count()
    band_masks = _lsh_band_masks(ticker_count, bit_flip_prob, seed)
    word_indices = range(_SIGNATURE_WORDS)
    masked_words = [
        F.col("signature")[i].bitwiseAND(F.col("mask")[i]) for i in word_indices
    ]
    entries = signatures.select(
        "*", F.posexplode(band_masks).alias("band", "mask")
    ).select("ticker", "band", F.xxhash64(*masked_words).alias("bucket"))
    buckets = Series(("band", "bucket"), ("ticker",))
    if ticker_count > get_max_series_rows(entries):
        entries = buckets.split(entries)
    ranked = buckets.accumulate(
        entries, place=running_count(), places=running_count().overall()
    )
    members = ranked.filter(F.col("places") > 1).join(signatures, "ticker")
    tile, last_tile = (
        F.floor((F.col(name) - 1) / tile_size) for name in ("place", "places")
    )

    def build_join_side(
        suffix: str, other_suffix: str, other_tiles: Column
    ) -> DataFrame:
        return members.select(
            *buckets.keys,
            F.col("ticker").alias(f"ticker_{suffix}"),
            F.col("signature").alias(f"signature_{suffix}"),
            tile.alias(f"tile_{suffix}"),
            F.explode(other_tiles).alias(f"tile_{other_suffix}"),
        )

    xor_words = [
        F.col("signature_a")[i].bitwiseXOR(F.col("signature_b")[i])
        for i in word_indices
    ]
    # Four standard deviations above the expected Hamming distance of a pair at the threshold.
    max_distance = _SIGNATURE_BITS * bit_flip_prob + 4 * math.sqrt(
        _SIGNATURE_BITS * bit_flip_prob * (1 - bit_flip_prob)
    )
    is_close = sum(F.bit_count(word) for word in xor_words) <= max_distance
    return (
        build_join_side("a", "b", F.sequence(tile, last_tile))
        .hint("merge")
        .join(
            build_join_side("b", "a", F.sequence(F.lit(0), tile)),
            [*buckets.keys, "tile_a", "tile_b"],
        )
        .filter((F.col("ticker_a") < F.col("ticker_b")) & is_close)
        .select("ticker_a", "ticker_b")
        .distinct()
    )
