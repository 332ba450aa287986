"""Tests that benchmark items are detected at any position and clean documents are not flagged."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
)
from tests.plans import explain_plan, nodes
from tests.rows import table, collect_sorted_tuples, values
from tickloom.llm import decontamination
from tickloom.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from tickloom.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints

BENCHMARK_SCHEMA = "item_id long, text string"
ITEMS = {size: random_text(size, size, "bb") for size in [*range(3, 70), 150, 400]}


def make_contaminated_text(passage: str, seed: int) -> str:
    return f"{random_text(seed % 9, seed)} {passage} {random_text(seed % 7, -seed)}"


def test_window_fingerprints_match_weighted_majority_vote():
    rng = np.random.default_rng(1)
    hashes = rng.integers(1 << 64, size=9000, dtype=np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, len(hashes))
    votes = (2.0 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) - 1) * weights[
        :, None
    ]
    for sizes in ([1, 13, 63], [64, 300]):
        windows = {size: np.arange(0, len(hashes) - size + 1, 7) for size in sizes}
        for size, fingerprints in window_fingerprints(hashes, weights, windows).items():
            majority = [
                votes[start : start + size].sum(axis=0) > 0 for start in windows[size]
            ]
            assert (fingerprints == np.packbits(majority).view(np.uint64)).all()


@pytest.mark.parametrize("max_copies", [0, 1, 17, 1 << 16])
@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius, max_copies):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64)
    noise = np.packbits(rng.random((6000, 64)) < rng.random((6000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, len(noise)) ^ noise
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    matches = HammingIndex(fingerprints, radius, max_copies).search(queries)
    assert (np.unique(matches.T, axis=0) == expected).all()


def test_detects_copies_in_single_and_multi_pass_search(spark):
    reformatted = {
        size: item.upper().replace(" ", ",\n“") for size, item in ITEMS.items()
    }
    copies = [
        (size, make_contaminated_text(reformatted[size], seed), "copy")
        for size in ITEMS
        for seed in range(4)
    ]
    edited = [
        (n, make_contaminated_text(replace_random_words(ITEMS[n], 1, n), n), "edit")
        for n in range(20, 70)
    ]
    reordered = [
        (size, " ".join(sorted(ITEMS[size].split())), "clean") for size in range(20, 70)
    ]
    clean = [(seed, random_text(300, 1000 + seed, "bb"), "clean") for seed in range(50)]
    docs = table(spark, DOCUMENTS_SCHEMA, copies + edited + reordered + clean)
    benchmark = table(spark, BENCHMARK_SCHEMA, ITEMS.items())
    single_pass = find_leaks(docs, benchmark).collect()
    for row in single_pass:
        if row.lang != "edit":
            assert [leak[:2] for leak in row.leaks] == [(1.0, row.doc_id)] * (
                row.lang == "copy"
            )
    assert (
        np.mean([row.contaminated for row in single_pass if row.lang == "edit"]) >= 0.95
    )
    multi_pass = find_leaks(
        docs, benchmark, LeakSearchConfig(words_per_pass=1500)
    ).collect()
    assert sorted(multi_pass) == sorted(single_pass)


def test_million_word_benchmark_scans_corpus_once(spark, tmp_path):
    words = F.transform(
        F.sequence(F.lit(1), F.lit(100)), lambda i: F.concat_ws("x", "id", i)
    )
    items = (
        spark.range(10_000)
        .select("id", F.array_join(words, " "))
        .toDF("item_id", "text")
    )
    leaked_items = collect_sorted_tuples(items.filter("item_id % 250 = 0"))
    rows = [(n, make_contaminated_text(text, n), "copy") for n, text in leaked_items]
    rows += [
        (n, make_contaminated_text(replace_random_words(text, 2, n), n), "edit")
        for n, text in leaked_items
    ]
    rows += [(n, random_text(200, n), "clean") for n, _ in leaked_items]
    table(spark, DOCUMENTS_SCHEMA, rows).coalesce(1).write.parquet(
        str(tmp_path / "documents")
    )
    result = find_leaks(spark.read.parquet(str(tmp_path / "documents")), items)
    plan = explain_plan(result)
    node_counts = [
        len(nodes(plan, name))
        for name in ("Scan parquet", "ArrowEvalPython", "Exchange")
    ]
    assert node_counts == [1, 1, 0]
    for row in result.collect():
        assert [leak.item_id for leak in row.leaks] == [row.doc_id] * (
            row.lang != "clean"
        )


def test_detects_all_partial_quotes_meeting_similarity_threshold(spark):
    items = {
        size: [f"w{size}x{index}" for index in range(size)] for size in range(10, 70)
    }
    rows = []
    for size, words in items.items():
        # A standalone quote needs half of the item's shingles; an embedded one needs two thirds.
        standalone_len, embedded_len = (
            math.ceil(sixths * (size - 2) / 6) + 2 for sixths in (3, 4)
        )
        rows += [
            (size, " ".join(words[start : start + standalone_len]))
            for start in range(size - standalone_len + 1)
        ]
        for start in range(size - embedded_len + 1):
            quote = " ".join(words[start : start + embedded_len])
            rows.append(
                (
                    size,
                    f"{random_text(30 + start, start)} {quote} {random_text(30, size)}",
                )
            )
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(size, " ".join(item_words)) for size, item_words in items.items()],
    )
    result = find_leaks(table(spark, DOCUMENTS_SCHEMA, rows), benchmark).collect()
    assert sum(
        [leak.item_id for leak in row.leaks] == [row.doc_id] for row in result
    ) == len(rows)


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    def shingle_set(words):
        return set(zip(words, words[1:], words[2:]))

    def max_jaccard_similarity(item, words):
        starts = range(1 - len(item), len(words))
        windows = (
            shingle_set(words[max(start, 0) : start + len(item)]) for start in starts
        )
        item_shingles = shingle_set(item)
        return max(
            len(item_shingles & window) / len(item_shingles | window)
            for window in windows
        )

    items = {
        size: [f"w{size}x{index}" for index in range(size)] for size in range(20, 70)
    }
    texts = {size: " ".join(item_words) for size, item_words in items.items()}
    rows = [
        (n, make_contaminated_text(replace_random_words(texts[n], k % 4, n * k), n + k))
        for n in items
        for k in range(12)
    ]
    result = find_leaks(
        table(spark, DOCUMENTS_SCHEMA, rows),
        table(spark, BENCHMARK_SCHEMA, texts.items()),
    )
    detected = []
    for row in result.collect():
        max_similarity = max_jaccard_similarity(items[row.doc_id], row.text.split())
        assert all(
            0.5 <= leak.similarity <= max_similarity + 1e-12 for leak in row.leaks
        )
        detected += [row.contaminated] * (max_similarity >= 0.5)
    assert len(detected) > 500 and np.mean(detected) >= 0.97


def test_shared_template_shingles_are_downweighted(spark):
    template = random_text(40, 1)
    unique_suffix = random_text(20, 2, "cc")
    suffixes = [unique_suffix, *(random_text(20, seed) for seed in range(10, 19))]
    items = [(n, f"{template} {suffix}") for n, suffix in enumerate(suffixes)]
    docs = documents(
        spark,
        [
            f"one two {template} {unique_suffix}x",
            f"{template} {random_text(20, 3, 'bb')}",
        ],
    )
    result = collect_by_id(find_leaks(docs, table(spark, BENCHMARK_SCHEMA, items)))
    template_weight = 38 * math.log(2) / math.log(11)
    # With the item's last word changed, its window ties with the one starting a word earlier.
    assert result[0].leaks == [
        (pytest.approx((template_weight + 19) / (template_weight + 21)), 0, 1)
    ]
    assert result[1].leaks == []


def test_similarities_match_when_shared_counts_exceed_broadcast_limit(
    spark, monkeypatch
):
    prefixes = [random_text(20, seed) for seed in range(4)]
    items = [(n, f"{prefixes[n % 4]} {random_text(30, n, 'cc')}") for n in range(8)]
    # These texts end in shingles that are shared only by other items.
    mixed = [" ".join([*item.split()[:-6], prefixes[(n + 1) % 4]]) for n, item in items]
    docs = documents(
        spark, [None, random_text(80, 9), items[0][1], f"{mixed[1]} {mixed[1]}", *mixed]
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    config = LeakSearchConfig(words_per_pass=200)
    broadcast_result = collect_by_id(find_leaks(docs, benchmark))
    monkeypatch.setattr(decontamination, "_MAX_SHARED_FEATURES", 2)
    join_result = collect_by_id(find_leaks(docs, benchmark, config))
    assert sum(row.contaminated for row in join_result.values()) == 10
    for doc_id, row in broadcast_result.items():
        expected = [
            (pytest.approx(leak[0], rel=1e-12), *leak[1:]) for leak in row.leaks
        ]
        assert join_result[doc_id].asDict() == row.asDict() | {"leaks": expected}


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = ITEMS[30]
    items = [(1, item), (1, item), (None, item), (2, None), (3, "ba da")]
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    long_text = f"{random_text(250_000, 1)} {item}"
    rows = [
        (None, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "ba da"),
        (4, long_text),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumn("leaks", F.lit("mine"))
    assert values(find_leaks(docs, benchmark), F.size("leaks"), "doc_id") == [
        2,
        2,
        0,
        0,
        0,
        2,
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert collect_sorted_tuples(clean_docs, "doc_id", "leaks") == [
        (1, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_empty_search_pass_adds_no_leaks(spark):
    docs = documents(spark, [ITEMS[30], None])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, ITEMS[30])])
    result = find_leaks(docs, benchmark, LeakSearchConfig(words_per_pass=15))
    assert collect_sorted_tuples(result, "doc_id", "contaminated") == [
        (0, True),
        (1, False),
    ]
