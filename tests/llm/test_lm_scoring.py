"""Tests for attention model causality, normalization and training, and for exact unigram scores."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text
from tests.rows import table, values
from tickloom.llm import lm_scoring
from tickloom.llm.attention import END, Architecture, AttentionModel
from tickloom.llm.batches import sizes_to_offsets
from tickloom.llm.learning import RowGradient
from tickloom.llm.lm_scoring import TrainingConfig, score_texts, train_language_model

N_SYMBOLS = 11
ARCHITECTURE = Architecture(context=6, stride=4, width=8, hidden=5)


@pytest.fixture(scope="module")
def network():
    """Return an attention model with large random double-precision weights."""
    rng = np.random.default_rng(1)
    initial_model = AttentionModel.from_counts(
        np.arange(1, N_SYMBOLS + 1), ARCHITECTURE
    )
    weights = {
        name: rng.normal(0, 0.4, layer.shape)
        for name, layer in initial_model.weights.items()
    }
    return replace(initial_model, weights=weights)


def reference_distribution(model, context):
    """Return the next-symbol distribution for a ``context`` that begins at the start of a window."""
    w, tree = model.weights, model.tree
    embeddings = w["symbols"][context] + w["places"][: len(context)]
    scores = np.exp(
        (embeddings @ w["key"])
        @ (embeddings[-1] @ w["query"])
        / math.sqrt(ARCHITECTURE.width)
    )
    state = embeddings[-1] + scores / scores.sum() @ (embeddings @ w["value"])
    state = state + np.maximum(state @ w["expand"], 0) @ w["contract"]
    branch_probs = 1 / (
        1 + np.exp(-tree.signs * (w["choices"] @ state + tree.log_odds)[tree.nodes])
    )
    return np.multiply.reduceat(branch_probs, tree.bounds[:-1])


def test_batched_windows_score_each_symbol_once_from_preceding_context(network):
    rng = np.random.default_rng(2)
    sequences = [rng.integers(N_SYMBOLS, size=size) for size in (1, 4, 0, 5, 8, 900)]
    expected = []
    pad_length = ARCHITECTURE.context - ARCHITECTURE.stride + 1
    for sequence in sequences:
        padded = [END] * pad_length + list(sequence)
        log_prob = 0.0
        for pos, symbol in enumerate(sequence):
            context = padded[pos - pos % ARCHITECTURE.stride : pos + pad_length]
            probs = reference_distribution(network, context)
            assert probs.sum() == pytest.approx(1)
            log_prob += math.log(probs[symbol])
        expected.append(log_prob)
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    actual = network.log_probabilities(np.concatenate(sequences), offsets)
    assert actual == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    symbols = rng.integers(N_SYMBOLS, size=30)
    offsets = np.array([0, 7, 30])
    ((_, windows, loss_mask),) = network._batches(symbols, offsets, 100)

    def compute_loss(name, delta):
        perturbed_model = replace(
            network, weights=network.weights | {name: network.weights[name] + delta}
        )
        return -perturbed_model.log_probabilities(symbols, offsets).sum() / len(symbols)

    for name, gradient in network._gradients(windows, loss_mask).items():
        delta = 1e-6 * rng.standard_normal(network.weights[name].shape)
        rows, gradient = (
            gradient if isinstance(gradient, RowGradient) else (..., gradient)
        )
        loss_diff = compute_loss(name, delta) - compute_loss(name, -delta)
        assert loss_diff == pytest.approx(2 * np.vdot(gradient, delta[rows]), 1e-4)


def test_sparse_gradients_only_include_rows_for_batch_symbols():
    model = AttentionModel.from_counts(np.ones(4096), ARCHITECTURE)
    ((_, windows, loss_mask),) = model._batches(
        np.array([7, 9, 7]), np.array([0, 3]), 1
    )
    gradients = model._gradients(windows, loss_mask)
    assert gradients["symbols"].rows.tolist() == [END, 7, 9]
    assert len(gradients["choices"].rows) <= 2 * 12


def test_attention_learns_to_copy_earlier_symbol():
    """Each training sequence consists of a key, two filler symbols and the same key."""
    keys = np.random.default_rng(4).integers(3, N_SYMBOLS, size=30_000)
    symbols = np.stack(
        [keys, np.full_like(keys, 1), np.full_like(keys, 2), keys], axis=1
    ).ravel()
    model = AttentionModel.from_counts(
        np.bincount(symbols) + 1, replace(ARCHITECTURE, width=16)
    )
    trained_model = model.trained(symbols, 4 * np.arange(len(keys) + 1), 0.02, 0)
    eval_symbols = np.array([5, 1, 2, 5, 5, 1, 2, 6])
    match_log_prob, mismatch_log_prob = trained_model.log_probabilities(
        eval_symbols, np.array([0, 4, 8])
    )
    assert match_log_prob > math.log(1 / 12) and mismatch_log_prob < match_log_prob - 3


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), b""]


def test_scores_are_exact_regardless_of_vocabulary_broadcast_limit(spark, tokenizer):
    edge_case_texts = [None, "", "Ünï ÜNÏ a\xa0b\vA", "twice", "twice"]
    training_texts = [*(random_text(400, seed) for seed in range(60)), *edge_case_texts]
    model = train_language_model(
        documents(spark, training_texts), tokenizer, TrainingConfig(words_per_task=5000)
    )
    held_out_text = random_text(300, 99)
    texts = [
        *training_texts[-5:],
        " \n",
        "never 漢字 seen",
        random_text(40_000, 98),
        "\xa0" * 1_100_000,
    ]
    texts += [held_out_text, held_out_text[::-1]]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text, None, f"{i:02}") for i, text in enumerate(texts)],
    )
    docs_df = docs_df.withColumn("score", F.lit("clashes"))
    broadcast_rows, joined_rows = (
        score_texts(docs_df, model, n).orderBy("source").collect() for n in (10**6, 3)
    )

    counts = Counter(token for text in training_texts for token in tokens(text))
    for text, broadcast_row, joined_row in zip(
        texts, broadcast_rows, joined_rows, strict=True
    ):
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        for actual in (broadcast_row, joined_row):
            assert (actual.n_tokens, actual.n_known) == (
                len(token_counts),
                np.count_nonzero(token_counts),
            )
            assert actual.base_score == pytest.approx(unigram_score, rel=1e-10)
        assert broadcast_row.score < 0 and joined_row.score == pytest.approx(
            broadcast_row.score, rel=1e-5
        )
    assert broadcast_rows[-2].score > 0.8 * broadcast_rows[-1].score

    weights = model.network.weights
    untrained_network = replace(
        model.network, weights=weights | {"choices": 0 * weights["choices"]}
    )
    baseline_df = score_texts(
        documents(spark, [held_out_text]), replace(model, network=untrained_network)
    )
    (baseline_score,) = values(baseline_df, "score")
    assert broadcast_rows[-2].score > 0.97 * baseline_score


def test_training_uses_each_token_of_large_corpus_exactly_once(
    spark, tokenizer, monkeypatch
):
    token_counts = Counter()

    def record_tokens(network, encoder, passages_df, *schedule):
        for passage in passages_df.collect():
            token_counts.update(tokens(passage.text)[: None if passage.closes else -1])
        return network

    monkeypatch.setattr(lm_scoring, "_train_copies", record_tokens)
    edge_case_texts = [
        None,
        "",
        " " * 600,
        "漢😀" * 700,
        "x" * 512,
        "a\xa0b\vc\n" * 300,
        "twice",
        "twice",
    ]
    texts = [*(random_text(4000, seed) for seed in range(100)), *edge_case_texts]
    model = train_language_model(documents(spark, texts), tokenizer)
    assert token_counts.total() == model.n_tokens
    assert token_counts == Counter(token for text in texts for token in tokens(text))


def test_model_trained_on_empty_corpus_can_score_text(spark, tokenizer):
    model = train_language_model(
        documents(spark, []), tokenizer, TrainingConfig(phases=1)
    )
    (row,) = score_texts(documents(spark, ["the cat"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(
        3 * math.log10(0.5) - 2 * math.log10(tokenizer.size - 1)
    )
