"""Tests that the Jaccard similarity join finds the same edges and clusters as brute force."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    replace_random_words,
    random_text,
)
from tests.rows import table, collect_sorted_tuples
from tickloom.errors import InvalidConfig
from tickloom.llm import lsh_forest
from tickloom.llm.lsh_forest import LSHForestConfig
from tickloom.llm.near_duplicates import drop_near_duplicates, jaccard_classes


def brute_force_clusters(texts):
    """Return (document ID, cluster ID, edge count) for each text by comparing all pairs."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    cluster_ids, edge_counts = list(range(len(texts))), Counter()
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            edge_counts.update([a, b])
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, edge_counts[doc_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_near_duplicate_texts():
    frequent_text = random_text(150, 1)
    passage = random_text(60, 2)
    long_text = random_text(30_000, 3)
    unique_words = [f"w{n}" for n in range(105)]
    chain = [random_text(120, 4)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 2, seed))
    return [
        *(
            replace_random_words(frequent_text, 1 + seed % 3, seed)
            for seed in range(120)
        ),
        *[frequent_text] * 20,
        frequent_text.upper().replace(" ", "\n "),
        *chain,
        *(f"{passage} {random_text(5 + seed, 100 + seed)}" for seed in range(30)),
        *(random_text(40, 200 + seed) for seed in range(30)),
        # Pairs exactly at the Jaccard threshold and just below it.
        *(" ".join(unique_words[:size]) for size in (84, 104, 105)),
        long_text,
        replace_random_words(long_text, 100, 5),
        long_text[: len(long_text) // 2],
        *[None, None, "", " \n", "two words", "Two  words", "words two"],
    ]


@pytest.mark.parametrize("tight", [False, True])
def test_edges_and_clusters_match_brute_force(spark, monkeypatch, tight):
    """With ``tight``, the large cluster spans many blocks and tiles, and broadcast hints are off."""
    config = LSHForestConfig(small_node=3, block_sets=8) if tight else LSHForestConfig()
    if tight:
        monkeypatch.setattr("tickloom.runtime.MAX_BROADCAST_ROWS", -1)
    texts = make_near_duplicate_texts()
    assert collect_sorted_tuples(
        jaccard_classes(documents(spark, texts), forest=config)
    ) == brute_force_clusters(texts)


def test_shuffled_rows_scale_about_linearly_with_dense_cluster_size(spark, monkeypatch):
    texts = []
    tile_dfs = []
    make_tiles = lsh_forest._tiles
    for size in (150, 300):
        original = random_text(200, size)
        texts += [
            replace_random_words(original, 3 if seed < 3 else 1, seed)
            for seed in range(size)
        ]

    def record_tiles(*args):
        tile_dfs.append(make_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(lsh_forest, "_tiles", record_tiles)
    clusters_df = jaccard_classes(
        documents(spark, texts), forest=LSHForestConfig(small_node=3, block_sets=16)
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(texts)
    in_small_cluster = F.col("id.doc_id") < 150
    small_count, large_count = (
        tile_dfs[0]
        .select(F.count_if(in_small_cluster), F.count_if(~in_small_cluster))
        .first()
    )
    assert (
        large_count < 2.5 * small_count
        and large_count < 2 * 300 * LSHForestConfig().trees
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (random_text(100, seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (7, replace_random_words(a, 1, 1)),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (7, d),
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, [*rows, (8, None), (9, "")])
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["id", "row", "count", "stays"], F.lit("mine"))
    )
    deduplicated = drop_near_duplicates(conflicting_df).collect()
    assert (
        list(deduplicated[0].asDict()) == conflicting_df.columns
        and deduplicated[0].row == "mine"
    )
    expected = [(5, a), (5, b), (None, c), (7, d), (8, None), (9, "")]
    assert Counter(row[:2] for row in deduplicated) == Counter(expected)


def test_prefix_is_shortened_to_meet_target_recall():
    target_recalls = (0.9, 0.999, 0.99999)
    configs = [
        LSHForestConfig(target_recall=recall, depth=12) for recall in target_recalls
    ]
    assert [config.needed_prefix for config in configs] == [11, 7, 5]
    with pytest.raises(InvalidConfig, match="cannot reach"):
        LSHForestConfig(trees=2)


def test_minhash_collision_rate_matches_jaccard_similarity():
    config = LSHForestConfig()
    rng = np.random.default_rng(1)
    collisions = []
    for shingles in rng.integers(1 << 63, size=(300, 100), dtype=np.uint64):
        shingle_sets = shingles[:90], shingles[10:]
        a, b = (
            np.frombuffer(config.signature(shingle_set), "<u2")
            for shingle_set in shingle_sets
        )
        collisions.append((a == b).reshape(config.trees, config.depth))
    assert np.mean(collisions) == pytest.approx(0.8, abs=0.01)
    assert np.all(collisions, axis=2).mean() == pytest.approx(
        0.8**config.depth, abs=0.02
    )
