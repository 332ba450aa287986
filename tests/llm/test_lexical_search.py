"""Tests that shared partial sums reduce work and that BM25 rankings match a brute-force reference."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text, random_words
from tests.rows import table, collect_sorted_tuples
from tickloom.llm import lexical_search
from tickloom.llm.lexical_search import BM25Config, build_index, rank_documents, search
from tickloom.llm.shared_sums import mine_shared_sets

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_ranking(docs, items, k):
    doc_terms = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    n_docs = len(doc_terms)
    n_tokens = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    for item_id, text in set(items):
        query_terms, candidates = terms(text), []
        for doc_id, term_freqs in doc_terms:
            length_norm = 50 + 50 * term_freqs.total() * n_docs // n_tokens
            score = 0
            for term in query_terms.keys() & term_freqs.keys():
                idf = math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                score += idf * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + 20 * length_norm)
                )
            candidates += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        for rank, (score, *_, doc_id) in enumerate(sorted(candidates)[:k], 1):
            yield item_id, rank, doc_id, -score


def expand_node_terms(sums, n_terms):
    """Expand each sum node into its leaf terms, preserving duplicates."""
    node_terms = [[term] for term in range(n_terms)]
    for operands in sums:
        node_terms.append(
            sorted(term for operand in operands for term in node_terms[operand])
        )
    return node_terms[n_terms:]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=12))
def test_shared_sums_include_each_query_term_once_without_extra_additions(queries):
    sums = mine_shared_sets(queries, 12)
    assert expand_node_terms(sums, 12)[-len(queries) :] == [
        sorted(query) for query in queries
    ]
    assert sum(map(len, sums)) <= sum(map(len, queries))


def test_shared_sets_reuse_shared_subsets():
    queries = [{0, 1, 2, 3}, {0, 1, 2, 3, 4}, {0, 1, 5}]
    assert mine_shared_sets(queries, 6) == [[0, 1], [2, 3, 6], [7], [4, 7], [5, 6]]


def test_terms_common_to_all_queries_are_summed_once():
    queries = [{*range(40), *range(40 + 5 * n, 45 + 5 * n)} for n in range(100)]
    sums = mine_shared_sets(queries, 540)
    assert sum(map(len, sums)) == 40 + 100 * 6


@pytest.mark.parametrize("tight", [False, True])
def test_ranking_matches_reference_on_edge_cases(spark, monkeypatch, tight):
    """With ``tight``, the vocabulary exceeds the broadcast limit and items span multiple blocks."""
    config = BM25Config(terms_per_block=2500) if tight else BM25Config()
    if tight:
        monkeypatch.setattr(lexical_search, "MAX_VOCABULARY_BYTES", 10)
    duplicate_text = random_text(40, 1)
    edge_case_text = "ÉCOLE école x_y 1.5 a\xa0b “Q” 😀\0z\x7f"
    texts = [
        *(random_text(5 + 7 * seed, seed) for seed in range(60)),
        *[duplicate_text] * 30,
    ]
    texts += [None, "", " ,.- ", edge_case_text, random_text(150_000, 2) + " needle"]
    docs = [
        *reversed(list(enumerate(texts))),
        (None, duplicate_text),
        (None, edge_case_text),
        (3, texts[3]),
    ]
    queries = [
        duplicate_text,
        edge_case_text,
        edge_case_text.upper(),
        "NEEDLE",
        "unheard",
        None,
        "",
        random_text(8000, 3),
    ]
    queries += [
        f"{' '.join(random_words(40, 1)[:12])} {random_text(15, seed)}"
        for seed in range(20)
    ]
    items = [*enumerate(queries), (0, duplicate_text), (3, "ba"), (None, "da da da")]
    conflicting_columns = dict.fromkeys(
        ["term", "query", "score", "rank", "counted"], F.lit("mine")
    )
    input_dfs = table(spark, DOCUMENTS_SCHEMA, docs).repartition(3), table(
        spark, ITEMS_SCHEMA, items
    )
    ranked_df = rank_documents(
        *(df.withColumns(conflicting_columns) for df in input_dfs), 7, config
    )
    assert ranked_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(collect_sorted_tuples(ranked_df)) == Counter(
        reference_ranking(docs, items, 7)
    )


def test_empty_documents_or_items_return_no_rows(spark):
    assert (
        rank_documents(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        search(
            build_index(documents(spark, ["a"])), table(spark, ITEMS_SCHEMA, [])
        ).collect()
        == []
    )
