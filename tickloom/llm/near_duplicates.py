"""Near-duplicate detection via a self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. An LSH forest then generates
candidates among the distinct sets, which are verified on their full shingle sets. Links are counted
and merged locally, so the row count for a near-duplicate cluster does not scale with its number of
pairs. Sets close to the centre of a large cluster skip comparison with each other entirely.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    lookup_sorted,
    map_texts,
    concat_ranges,
    with_memory_release,
    slice_by_size,
    to_struct_array,
    align_batches_to_groups,
    sanitise_text,
)
from tickloom.llm.graphs import connected_components
from tickloom.llm.lsh_forest import (
    MIN_LOAD,
    LSHForestConfig,
    num_partitions_for,
    assign_buckets,
    plan_probes,
)
from tickloom.llm.tables import aggregate_by_key, unused_column_name, materialize
from tickloom.llm.words import distinct, hash_words, shingles
from tickloom.runtime import broadcast_if_small, spread

_ID_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"
# A bucket's probes are split into batches of this many times the bucket's capacity.
_BLOCKS_PER_PROBE_BATCH = 8
# Shingles in more indexed sets than this are counted with a matrix product instead of posting lists.
_MAX_POSTINGS = 8


def jaccard_classes(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``class_id`` and ``n_links`` per row.

    Two rows are linked if the similarity of their full texts reaches the forest's threshold. Words
    are split on ASCII whitespace and lower-cased, and shingles are compared as 64-bit hashes. A
    class is a connected component of the links, identified by its smallest non-null ``doc_id``.

    A text shorter than the shingle width forms a single shingle. Null, empty and blank texts have
    no links. Duplicate rows are treated like any other copy.
    """
    return _assign_classes(docs, shingle_words, forest).select(
        "row.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each ``jaccard_classes`` class.

    Ties are broken by text hash. If several rows still tie, an arbitrary one is kept.
    """
    join_key = unused_column_name(docs)
    keep_flags = (
        _assign_classes(docs, shingle_words, forest)
        .filter(F.col("n_links") > 0)
        .groupBy(
            F.col("row").alias(join_key),
            (F.col("row") == F.col("first")).alias("stays"),
        )
        .count()
    )
    affected_keys = materialize(
        keep_flags.filter(~F.col("stays") | (F.col("count") > 1))
    )
    keyed_docs = docs.withColumn(join_key, _row_id())
    unaffected_docs = keyed_docs.join(
        broadcast_if_small(affected_keys.select(join_key)), join_key, "anti"
    )
    tied_docs = keyed_docs.join(
        broadcast_if_small(affected_keys.filter("stays").select(join_key)),
        join_key,
        "semi",
    )
    return unaffected_docs.union(tied_docs.dropDuplicates([join_key])).drop(join_key)


def _row_id() -> Column:
    """Build a row key that sorts by ``doc_id``, nulls last, and distinguishes texts sharing an id."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull(), doc_id, F.xxhash64("text")).cast(_ID_TYPE)


def _assign_classes(
    docs: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    """Return each ``row`` key with the smallest key in its class (``first``) and its ``n_links``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, shingle_words)
        return to_struct_array(
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
            ),
            size=pa.array([len(shingle_set) for shingle_set in sets]),
            signature=pa.array([forest.signature(shingle_set) for shingle_set in sets]),
        )

    sketch = map_texts(
        sanitise_text(), compute_sketches, "digest binary, size long, signature binary"
    )
    row_sketches = materialize(
        docs.select(_row_id().alias("row"), sketch.alias("set")).select("row", "set.*")
    )
    sets = materialize(
        row_sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size", "signature")
        .agg(F.min("row").alias("id"), F.count("*").alias("copies"))
    )
    members = assign_buckets(sets, forest)
    copy_counts = sets.select("id", "copies")
    cliques = _find_cliques(docs, members, shingle_words, forest)
    probes = materialize(plan_probes(members, cliques, forest).join(copy_counts, "id"))
    verified = _verify_candidates(
        _build_comparison_groups(docs, probes, shingle_words, forest), forest
    )
    verified = materialize(
        verified
        if cliques is None
        else verified.union(_clique_links(cliques, copy_counts))
    )

    link_counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(verified.select("id", "linked_to").toDF("src", "dst"))
    set_classes = sets.join(link_counts, "id", "left").join(
        roots.toDF("id", "root"), "id", "left"
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return row_sketches.join(set_classes, "digest", "left").select(
        "row", F.coalesce("root", "id", "row").alias("first"), n_links.alias("n_links")
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    return [
        distinct(shingles(doc_words, min(width, len(doc_words))))
        for doc_words in np.split(word_hashes, offsets[1:-1])
    ]


def _with_shingles(sets: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``shingles`` to a materialized table of sets, computed from the text matching each ``id``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(texts, shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        )

    set_ids = broadcast_if_small(sets.select("id"))
    texts = docs.select(_row_id().alias("id"), "text").join(set_ids, "id", "semi")
    shingles_col = map_texts(sanitise_text(), compute_shingles, "array<long>").alias(
        "shingles"
    )
    return texts.dropDuplicates(["id"]).select("id", shingles_col).join(sets, "id")


def _find_cliques(
    docs: DataFrame, members: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame | None:
    """Return ``id`` and ``clique`` for sets near the pivot of an anchor group with several buckets.

    The pivot holds the shingles found in most sets of one of the group's buckets. Jaccard distance
    is a metric, so all sets within half the allowed distance of the pivot are similar to each other.
    Returns None if no group spans several buckets.
    """
    large_group_sets = members.filter(F.col("parts") > 1).select(
        "id", "anchor", "parts"
    )
    if not large_group_sets.count():
        return None
    large_group_sets = materialize(
        _with_shingles(large_group_sets, docs, shingle_words)
    )

    def compute_pivot(bucket: pa.Table) -> pa.Table:
        unique_shingles, counts = np.unique(
            bucket["shingles"].combine_chunks().flatten(), return_counts=True
        )
        return pa.table(
            {
                "anchor": bucket["anchor"][:1],
                "pivot": [unique_shingles[2 * counts > len(bucket)]],
            }
        )

    sample_bucket = large_group_sets.filter(F.pmod(F.hash("id"), "parts") == 0).select(
        "anchor", "shingles"
    )
    pivots = sample_bucket.groupBy("anchor").applyInArrow(
        compute_pivot, "anchor long, pivot array<long>"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot"))
    similarity = overlap / (F.size("shingles") + F.size("pivot") - overlap)
    clique_members = large_group_sets.join(pivots, "anchor").filter(
        2 * similarity > 1 + forest.threshold
    )
    return materialize(
        clique_members.select("id", F.xxhash64("anchor").alias("clique"))
    )


def _clique_links(cliques: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Link each set to all others in its clique, in the output format of ``_verify_candidates``."""
    members = copy_counts.join(broadcast_if_small(cliques), "id")
    totals = aggregate_by_key(
        members, ["clique"], total=F.sum("copies"), linked_to=F.min("id")
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return members.join(totals, "clique").select("id", link_count, "linked_to")


def _build_comparison_groups(
    docs: DataFrame, probes: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> DataFrame:
    """Replicate each candidate set and its shingles to each of its comparison groups (``meeting``).

    A group pairs one batch of a bucket's probes (``is_guest``) with the build side, which is all
    the sets assigned to that bucket (``is_host``).
    """
    probe_sets = _with_shingles(probes, docs, shingle_words)
    hot_buckets = (
        probes.withColumn("visited", F.explode("visits"))
        .groupBy("visited")
        .agg(
            num_partitions_for(_BLOCKS_PER_PROBE_BATCH * forest.block_sets).alias(
                "shifts"
            )
        )
        .filter(F.col("shifts") > 1)
    )
    n_batches = F.coalesce("shifts", F.lit(1))
    probe_batch_id = F.pmod(F.xxhash64("id"), n_batches)
    is_home_bucket = F.col("visited") == F.col("home")
    batch_ids = F.when(is_home_bucket, F.sequence(F.lit(0), n_batches - 1)).otherwise(
        F.array(probe_batch_id)
    )
    return (
        probe_sets.withColumn("visited", F.explode("visits"))
        .join(broadcast_if_small(materialize(hot_buckets)), "visited", "left")
        .withColumn("shift", F.explode(batch_ids))
        .select(
            F.xxhash64("visited", "shift").alias("meeting"),
            is_home_bucket.alias("is_host"),
            (F.col("shift") == probe_batch_id).alias("is_guest"),
            "id",
            "copies",
            "clique",
            "shingles",
        )
    )


def _verify_candidates(
    comparison_groups: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return each matched set's linked row count (``links``) and root (``linked_to``) per group."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "meeting"):
            copy_counts = batch["copies"].to_numpy()
            rows = np.arange(len(batch))
            link_counts = np.zeros(len(batch), np.int64)
            roots = rows.copy()
            for group_rows in np.split(
                rows, np.flatnonzero(np.diff(batch["meeting"].to_numpy())) + 1
            ):
                pairs = _similar_pairs(
                    batch[group_rows[0] : group_rows[-1] + 1], forest
                )
                np.add.at(
                    link_counts,
                    group_rows[pairs].ravel(),
                    copy_counts[group_rows[pairs[::-1]]].ravel(),
                )
                roots[group_rows] = group_rows[_component_roots(pairs, len(group_rows))]
            columns = {
                "id": batch["id"],
                "links": link_counts,
                "linked_to": batch["id"].take(roots),
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    sorted_groups = spread(comparison_groups, "meeting").sortWithinPartitions(
        "meeting", "id"
    )
    schema = f"id {_ID_TYPE}, links long, linked_to {_ID_TYPE}"
    return sorted_groups.mapInArrow(with_memory_release(verify_partition), schema)


def _similar_pairs(group: pa.RecordBatch, forest: LSHForestConfig) -> np.ndarray:
    """Return the (probe, build) row indices of pairs that reach the threshold, once per pair."""
    is_build = group["is_host"].to_numpy(zero_copy_only=False)
    probe_rows = np.flatnonzero(group["is_guest"].to_numpy(zero_copy_only=False))
    build_rows = np.flatnonzero(is_build)
    sets = group["shingles"]
    sizes = sets.value_lengths().to_numpy()
    index = _ShingleIndex(sets.take(build_rows))
    pairs = [np.empty((2, 0), np.int64)]
    clique = group["clique"].to_numpy()
    for chunk in slice_by_size(
        np.maximum(sizes[probe_rows], MIN_LOAD), forest.block_sets * MIN_LOAD // 2
    ):
        chunk_rows = probe_rows[chunk, None]
        overlap = index.overlaps(sets.take(probe_rows[chunk]))
        is_similar = (
            overlap / (sizes[chunk_rows] + sizes[build_rows] - overlap)
            >= forest.threshold
        )
        is_similar &= clique[chunk_rows] != clique[build_rows]
        probe_idx, build_idx = np.nonzero(
            is_similar & (~is_build[chunk_rows] | (chunk_rows < build_rows))
        )
        pairs.append(np.stack([chunk_rows[probe_idx, 0], build_rows[build_idx]]))
    return np.concatenate(pairs, axis=1)


class _ShingleIndex:
    """Inverted index for exact intersection sizes between query sets and the indexed sets."""

    def __init__(self, sets: pa.ListArray) -> None:
        flat_shingles = sets.flatten().to_numpy()
        set_idx = sets.value_parent_indices().to_numpy()
        self.shingles, shingle_idx, self.n_holders = np.unique(
            flat_shingles, return_inverse=True, return_counts=True
        )
        self.postings, self.starts = set_idx[np.argsort(shingle_idx)], sizes_to_offsets(
            self.n_holders
        )
        self.common = self.n_holders > _MAX_POSTINGS
        self.matrix = self._incidence(len(sets), set_idx, shingle_idx)

    def overlaps(self, sets: pa.ListArray) -> np.ndarray:
        shingle_idx = lookup_sorted(
            self.shingles, np.arange(len(self.shingles)), sets.flatten().to_numpy(), -1
        )
        query_idx = sets.value_parent_indices().to_numpy()[shingle_idx >= 0]
        shingle_idx = shingle_idx[shingle_idx >= 0]
        common_overlap = (
            self._incidence(len(sets), query_idx, shingle_idx) @ self.matrix.T
        ).astype(np.int64)
        n_postings = np.where(self.common, 0, self.n_holders)[shingle_idx]
        set_idx = self.postings[concat_ranges(self.starts[shingle_idx], n_postings)]
        flat_idx = np.repeat(query_idx, n_postings) * len(self.matrix) + set_idx
        return common_overlap + np.bincount(
            flat_idx, minlength=common_overlap.size
        ).reshape(common_overlap.shape)

    def _incidence(
        self, n_sets: int, set_idx: np.ndarray, shingle_idx: np.ndarray
    ) -> np.ndarray:
        columns = np.cumsum(self.common)
        is_common = self.common[shingle_idx]
        matrix = np.zeros((n_sets, columns[-1]), np.float32)
        matrix[set_idx[is_common], columns[shingle_idx[is_common]] - 1] = 1
        return matrix


def _component_roots(pairs: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using ``pairs`` as edges."""
    roots = np.arange(n_rows)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return roots
