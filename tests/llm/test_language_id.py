"""Tests that PPM code lengths match a reference coder and identify the language of held-out text."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    random_text,
)
from tests.rows import table, collect_sorted_tuples, values
from tickloom.llm import language_id
from tickloom.llm.language_id import (
    LanguageModels,
    CodeLengthTable,
    identify_languages,
    filter_by_language_score,
    train_language_models,
)

NGRAM_ORDER = 3
TRAINING_ROWS = [
    (None, random_text(80, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(10)
]


@pytest.fixture(scope="module")
def models(spark):
    edge_case_rows = [(1, None, "aa"), (2, "", "bb"), (3, "no label", None)]
    return train_language_models(
        table(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS + edge_case_rows), NGRAM_ORDER
    )


def contexts(text):
    """Yield each byte of ``text`` with its preceding contexts, longest first."""
    data = b"\xff" * NGRAM_ORDER + text.encode()
    for pos in range(NGRAM_ORDER, len(data)):
        yield data[pos], [
            data[pos - length : pos] for length in range(NGRAM_ORDER, -1, -1)
        ]


def reference_bits(text, lang):
    counts_by_context = defaultdict(Counter)
    for _, sample, label in TRAINING_ROWS:
        for byte, byte_contexts in contexts(sample if label == lang else ""):
            for context in byte_contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, byte_contexts in contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, byte_contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_regardless_of_chunk_size(models, monkeypatch):
    texts = [
        random_text(30, 99),
        "",
        "b",
        "unseen \0 bytes ☃",
        random_text(9, 98, "cc") + random_text(9, 97, "bb"),
    ]
    expected = [[reference_bits(text, lang) for lang in SYLLABLES] for text in texts]
    for chunk_bytes in (1 << 20, 7):
        monkeypatch.setattr(language_id, "_CHUNK_BYTES", chunk_bytes)
        np.testing.assert_allclose(models.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("n_listed", [0, 300])
def test_lookup_hits_and_misses_sum_to_total_code_length_across_chunks(
    models, monkeypatch, n_listed
):
    texts = pa.array(
        [
            random_text(30, 99),
            "",
            "b",
            "unseen \0 bytes ☃",
            random_text(9, 98, "cc"),
            "",
        ]
    )
    tree = models.trees["aa"]
    expected = models.code_lengths(texts)[:, 0]
    lookup_ngrams = tree.grams[len(tree.grams) - n_listed :]
    lookup_table = CodeLengthTable(
        NGRAM_ORDER, lookup_ngrams, tree.bits(lookup_ngrams, NGRAM_ORDER)[None]
    )
    monkeypatch.setattr(language_id, "_CHUNK_BYTES", 7)
    for row, total_bits in zip(lookup_table.partly_coded(texts), expected, strict=True):
        ngrams, counts = map(np.array, row["rest"].values.flatten())
        assert (
            row["bits"][0].as_py() + counts @ tree.bits(ngrams, NGRAM_ORDER)
            == total_bits
        )


@pytest.mark.parametrize("max_grams", [600, 4000])
def test_predictions_are_independent_of_ngram_broadcast_limit(spark, max_grams):
    relabelled_rows = [
        (None, text, "zz") for _, text, lang in TRAINING_ROWS if lang == "aa"
    ]
    training_df = table(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS + relabelled_rows)
    texts = [
        None,
        "",
        "12",
        "n",
        "k ☃",
        *(random_text(30, 99, lang) for lang in SYLLABLES),
    ]
    texts += [texts[-1], random_text(5000, 3, "bb")]
    docs_df = documents(spark, texts)
    distributed_models = train_language_models(training_df, NGRAM_ORDER, max_grams)
    expected = collect_by_id(
        identify_languages(docs_df, train_language_models(training_df, NGRAM_ORDER))
    )
    actual = collect_by_id(identify_languages(docs_df, distributed_models))
    for doc_id, row in expected.items():
        score = pytest.approx(row.score, rel=1e-12)
        assert actual[doc_id].asDict() == row.asDict() | {"score": score}
    confident_ids = {doc_id for doc_id, row in expected.items() if row.score > 0.65}
    assert (
        collect_by_id(filter_by_language_score(docs_df, distributed_models)).keys()
        == confident_ids
    )


def test_trees_over_broadcast_limit_stay_distributed_and_match_in_memory_trees(
    spark, models
):
    distributed_models = train_language_models(
        table(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS), NGRAM_ORDER, max_grams=400
    )
    assert min(len(tree.grams) for tree in models.trees.values()) > 400
    assert 0 < distributed_models.frequent.bits.size <= 400
    base_keys = [
        int.from_bytes(b"\1" + context + b"\0") for context in (b"???", b"aba", b"r d")
    ]
    ngrams = np.add.outer(base_keys, np.arange(256)).ravel()
    code_lengths_df = distributed_models.trees.priced(
        table(spark, "gram long", [(ngram,) for ngram in ngrams.tolist()])
    )
    bits_by_language = np.transpose(values(code_lengths_df, "bits", "gram"))
    for bits, tree in zip(bits_by_language, models.trees.values(), strict=True):
        assert np.array_equal(bits, tree.bits(ngrams, NGRAM_ORDER))
        assert np.exp2(-bits).reshape(-1, 256).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 6])
def test_distributed_models_identify_100_languages_with_arbitrary_labels(spark, order):
    labels = ["", "gram", "GRAM", "a.b", "`", *map(str, range(95))]
    rows = [(i, chr(0x4E00 + i) * 20, label) for i, label in enumerate(labels)]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows)
    distributed_models = train_language_models(docs_df, order, max_grams=200)
    assert (
        values(identify_languages(docs_df, distributed_models), "lang_pred", "doc_id")
        == labels
    )
    assert identify_languages(docs_df.limit(0), distributed_models).collect() == []


def test_classifies_held_out_documents_from_text_only(spark, models):
    rows = [
        (0, random_text(5, seed, lang), "aa", lang)
        for lang in SYLLABLES
        for seed in range(50, 70)
    ]
    predictions = identify_languages(
        table(spark, DOCUMENTS_SCHEMA, rows), models
    ).collect()
    assert len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.source and 0.99 < row.score <= 1 for row in predictions
    )


def test_handles_null_empty_non_alphabetic_and_mixed_language_texts(spark, models):
    mixed_text = random_text(20_000, 1) + " " + random_text(200_000, 2, "cc")
    docs_df = documents(spark, [None, "", "12 !?", mixed_text]).withColumn(
        "score", F.lit("clashes")
    )
    actual = collect_sorted_tuples(
        identify_languages(docs_df, models), "doc_id", "lang_pred", "score"
    )
    assert actual == [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "cc", 1)]
    assert collect_sorted_tuples(
        filter_by_language_score(docs_df, models), "doc_id", "score"
    ) == [(3, "clashes")]


def test_predicts_first_language_on_tie(models):
    identical_models = LanguageModels(
        NGRAM_ORDER, dict.fromkeys(["aa", "zz"], models.trees["aa"])
    )
    prediction = identical_models.predict(pa.array(["bada"]))[0].as_py()
    assert (prediction["lang_pred"], prediction["score"]) == ("aa", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    empty_models = train_language_models(documents(spark, []))
    assert values(
        identify_languages(documents(spark, ["text"]), empty_models), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), empty_models).collect() == []
