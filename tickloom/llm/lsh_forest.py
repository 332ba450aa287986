"""Generate candidate pairs of shingle sets with a MinHash LSH forest (Bawa et al., 2005).

A set's signature is split into one label per tree, and each tree is the prefix trie of its labels.
A node is keyed by its path, so the tries are stored as a node table that is sort-merge joined with
the labels. Two sets are candidates if they share a node. Each set shortens its matched prefix until
a pair at the threshold is found with the target recall. Where a trie is sparse, the prefix is
shortened further as long as the node stays small, which improves recall at little cost.

Candidate pairs are never materialized as rows. Each set is assigned a *home bucket* of bounded size
that it shares with its likely matches, and the search only returns the buckets each set must probe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    to_bytes_and_offsets,
    with_memory_release,
    slice_by_size,
    align_batches_to_groups,
)
from tickloom.llm.tables import let, aggregate_by_key, materialize
from tickloom.llm.words import distinct, mix64
from tickloom.runtime import broadcast_if_small, spread

# A set's load is its shingle count, floored at this value so that a single limit bounds both the
# number of sets and the number of shingles in a group.
MIN_LOAD = 512

_PROBE_COLUMNS = ["id", "size", "home", "clique"]
_SYMBOL_BYTES = 2
_PAIRS_PER_BATCH = 32_768
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest dimensions and the target recall for pairs at the similarity ``threshold``.

    A node counts as small if it holds at most ``small_node`` sets. Larger nodes are compared in
    blocks of about ``block_sets`` sets, which is also the target size of a home bucket.
    """

    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 6
    shortest_prefix: int = 3
    small_node: int = 32
    block_sets: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise InvalidConfig("the threshold and the recall must lie between 0 and 1")
        if self.recall(1) < self.target_recall:
            raise InvalidConfig(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )

    def recall(self, prefix: int) -> float:
        """Return a lower bound on recall at this prefix length, including screening losses."""
        return 1 - (1 - self.threshold**prefix) ** self.trees - self._screen_loss

    @cached_property
    def needed_prefix(self) -> int:
        """The longest prefix that reaches the target recall."""
        prefix = self.depth
        while self.recall(prefix) < self.target_recall:
            prefix -= 1
        return prefix

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature symbols for a pair to proceed to verification."""
        n, p = self.trees * self.depth, self.threshold
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self._screen_loss))

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute a set's concatenated labels for all trees. Each symbol is a truncated MinHash."""
        hashes = (mix64(shingles) >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._permutations), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = self._permutations * hashes[start : start + _SHINGLES_PER_BATCH]
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.astype("<u2").tobytes()

    @cached_property
    def _permutations(self) -> np.ndarray:
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        return (mix64(seeds).astype(np.uint32) | 1)[:, None]

    @property
    def _screen_loss(self) -> float:
        return (1 - self.target_recall) / 10


def assign_buckets(sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each set that shares a node, with its ``nodes``, ``home`` bucket and anchor group.

    ``sets`` is a materialized table of ``id``, ``size`` and ``signature``. An anchor group is keyed
    by ``anchor`` and split into ``parts`` buckets.
    """
    matched_sets = _matched_nodes(sets, forest).join(
        sets.select("id", "size", "signature"), "id"
    )
    return materialize(_with_home_buckets(materialize(matched_sets), forest))


def plan_probes(
    members: DataFrame, cliques: DataFrame | None, forest: LSHForestConfig
) -> DataFrame:
    """Return the ``home`` bucket and buckets to probe (``visits``) for each set with a candidate.

    Both sets of a candidate pair probe whichever of their home buckets has the larger id. Sets with
    the same ``clique`` in ``cliques`` are already known to be similar, so those pairs are skipped.
    """
    tiles = spread(_tiles(members, cliques, forest), "tile").sortWithinPartitions(
        "tile"
    )

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _screen_candidates(batch, forest)
            for batch in align_batches_to_groups(batches, "tile")
        )

    schema = StructType([tiles.schema[name] for name in _PROBE_COLUMNS])
    probes = tiles.mapInArrow(
        with_memory_release(screen_partition),
        schema.add("visits", ArrayType(LongType())),
    )
    probe_buckets = F.array_distinct(F.flatten(F.collect_set("visits")))
    return probes.groupBy(_PROBE_COLUMNS).agg(probe_buckets.alias("visits"))


def num_partitions_for(capacity: int) -> Column:
    """Build an aggregate for a group's partition count, at a load of ``capacity`` small sets each."""
    return F.ceil(F.sum(F.greatest("size", F.lit(MIN_LOAD))) / (capacity * MIN_LOAD))


def _matched_nodes(sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Find each set's ``nodes``: per tree, the shortest eligible prefix shared with another set."""
    max_prefix = forest.needed_prefix
    min_prefix = min(forest.shortest_prefix, max_prefix)
    label_bytes = _SYMBOL_BYTES * forest.depth

    def build_node_key(prefix: Column) -> Column:
        tree_key = F.unhex(F.lpad(F.hex("tree"), 4, "0"))
        return F.concat(tree_key, F.substring("label", 1, _SYMBOL_BYTES * prefix))

    labels = (
        sets.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
        )
        .withColumn(
            "label",
            F.substring("signature", F.col("tree") * label_bytes + 1, label_bytes),
        )
        .select("id", "tree", "label")
        .withColumn(
            "top",
            F.xxhash64("tree", F.substring("label", 1, _SYMBOL_BYTES * min_prefix)),
        )
    )
    # Most sets have no match even at the shortest prefix, so prune them before expanding paths.
    shared_prefixes = (
        labels.groupBy("top").count().filter(F.col("count") > 1).select("top")
    )
    paths = (
        materialize(
            labels.join(
                broadcast_if_small(materialize(shared_prefixes)), "top", "semi"
            ).drop("top")
        )
        .withColumn(
            "prefix", F.explode(F.sequence(F.lit(min_prefix), F.lit(max_prefix)))
        )
        .select("id", "tree", "prefix", build_node_key(F.col("prefix")).alias("node"))
    )
    node_stats = aggregate_by_key(
        paths, ["node"], members=F.count("*"), anchor=F.min(F.xxhash64("id"))
    )
    is_eligible = (F.col("prefix") == max_prefix) | (
        F.col("members") <= forest.small_node
    )
    eligible_nodes = paths.join(
        node_stats.filter(F.col("members") > 1).hint("merge"), "node"
    ).filter(is_eligible)

    def keep_shortest_per_tree(sorted_nodes: Column) -> Column:
        return F.filter(
            sorted_nodes,
            lambda node, i: ~node["tree"].eqNullSafe(
                F.get(sorted_nodes, i - 1)["tree"]
            ),
        )

    node_list = F.collect_list(F.struct("tree", "prefix", "node", "members", "anchor"))
    return eligible_nodes.groupBy("id").agg(
        let(F.sort_array(node_list), keep_shortest_per_tree).alias("nodes")
    )


def _with_home_buckets(matched_sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Bucket sets by the minimum anchor of their nodes, salting large groups into several buckets.

    Larger groups get higher bucket ids, so that an outlier probes the group and not the reverse.
    """
    anchored_sets = matched_sets.withColumn("anchor", F.array_min("nodes.anchor"))
    log_group_size = F.floor(F.log2(F.count("*")))
    group_stats = aggregate_by_key(
        anchored_sets,
        ["anchor"],
        parts=num_partitions_for(forest.block_sets),
        crowding=log_group_size,
    )
    bucket_hash = F.xxhash64("anchor", F.pmod(F.hash("id"), "parts"))
    bucket_id = F.shiftleft("crowding", 56) + F.shiftrightunsigned(bucket_hash, 8)
    return anchored_sets.join(group_stats, "anchor").withColumn("home", bucket_id)


def _tiles(
    members: DataFrame, cliques: DataFrame | None, forest: LSHForestConfig
) -> DataFrame:
    """Partition each node's sets into blocks and replicate them to one ``tile`` per block pair.

    The node's largest clique (``core``) gets its own blocks, which are never paired with each other.
    """
    passthrough_columns = [*_PROBE_COLUMNS, "signature"]
    if cliques is None:
        node_members = members.withColumn("clique", F.xxhash64("id")).select(
            *passthrough_columns, F.inline("nodes")
        )
        node_members = node_members.withColumn(
            "core", F.lit(None).cast("struct<count: long, clique: long>")
        )
    else:
        with_cliques = members.join(
            broadcast_if_small(cliques.select("id", "clique")), "id", "left"
        )
        node_members = with_cliques.select(*passthrough_columns, F.inline("nodes"))
        large_node_members = node_members.filter(
            F.col("members") > forest.block_sets
        ).dropna(subset="clique")
        clique_sizes = large_node_members.groupBy("node", "clique").count()
        largest_cliques = materialize(
            clique_sizes.groupBy("node").agg(
                F.max(F.struct("count", "clique")).alias("core")
            )
        )
        node_members = node_members.join(
            broadcast_if_small(largest_cliques), "node", "left"
        )
        node_members = node_members.withColumn(
            "clique", F.coalesce("clique", F.xxhash64("id"))
        )

    in_core = F.col("clique") == F.col("core.clique")
    n_core = F.zeroifnull("core.count")
    n_core_blocks, n_noncore_blocks = (
        F.ceil(n / forest.block_sets) for n in (n_core, F.col("members") - n_core)
    )
    block = F.when(in_core, n_noncore_blocks + F.pmod("home", n_core_blocks)).otherwise(
        F.pmod("home", n_noncore_blocks)
    )
    n_tiles = F.when(in_core, n_noncore_blocks).otherwise(
        n_noncore_blocks + n_core_blocks
    )
    other_block = F.col("other")
    return (
        node_members.filter(n_tiles > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            *passthrough_columns,
            F.xxhash64(
                "node", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("byte").alias("side"),
        )
    )


def _screen_candidates(
    tiles: pa.RecordBatch, forest: LSHForestConfig
) -> pa.RecordBatch:
    """Filter pairs by size ratio and signature agreement, and return each row's buckets to probe."""
    tile, side, size = (tiles[name].to_numpy() for name in ("tile", "side", "size"))
    clique = tiles["clique"].to_numpy()
    buckets, bucket_idx = np.unique(tiles["home"].to_numpy(), return_inverse=True)
    symbols = (
        to_bytes_and_offsets(tiles["signature"])[0][::_SYMBOL_BYTES]
        .reshape(len(tiles), -1)
        .copy()
    )
    rows = np.arange(len(tiles))
    n_following = np.searchsorted(tile, tile, "right") - rows - 1
    encoded_probes = []
    for chunk in slice_by_size(n_following, _PAIRS_PER_BATCH):
        pairs = np.stack(
            [
                np.repeat(rows[chunk], n_following[chunk]),
                concat_ranges(rows[chunk] + 1, n_following[chunk]),
            ]
        )
        passes_size_filter = (
            size[pairs].min(axis=0) / size[pairs].max(axis=0) >= forest.threshold
        )
        pairs = pairs[:, passes_size_filter & (side[pairs].sum(axis=0) == 0)]
        pairs = pairs[:, clique[pairs[0]] != clique[pairs[1]]]
        agreement = (symbols[pairs[0]] == symbols[pairs[1]]).sum(
            axis=1, dtype=np.uint16
        )
        pairs = pairs[:, agreement >= forest.min_agreement]
        encoded_probes.append(
            distinct((pairs * len(buckets) + bucket_idx[pairs].max(axis=0)).ravel())
        )
    probe_rows, probe_bucket_idx = np.divmod(
        distinct(np.concatenate(encoded_probes)), len(buckets)
    )
    candidate_rows, n_probes = np.unique(probe_rows, return_counts=True)
    candidates = tiles.select(_PROBE_COLUMNS).take(candidate_rows)
    return candidates.append_column(
        "visits", to_list_array(buckets[probe_bucket_idx], sizes_to_offsets(n_probes))
    )
