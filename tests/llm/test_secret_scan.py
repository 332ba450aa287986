"""Tests for regex secret matching and for the secret model's recall and false positive rate.

All credentials in this file are fake test data.
"""

import argparse
import http.client
import inspect
import json
import logging
import re
import unittest.case
import urllib.parse
import xml.dom.minidom
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text
from tests.rows import table, values
from tickloom.errors import InvalidConfig
from tickloom.llm import secret_model
from tickloom.llm.secret_labels import build_labelled_findings
from tickloom.llm.secret_model import Candidate, recall_threshold, train_secret_model
from tickloom.llm.secret_scan import (
    find_base_spans,
    candidates,
    redact_secrets,
    scan_secrets,
)

HEX = "0123456789abcdef" * 2
KEY = "Zq8Xw3Lm0Pv7Rt2Ys5Kd9Hb4Nc6Jf1Ga"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        None,
        "",
        *(f"{random_text(60, n)} {n}.25.0.17 token={n}{HEX}" for n in range(40)),
    ]
    return train_secret_model(build_labelled_findings(documents(spark, texts)))


def reference_spans(text):
    keyword = "(?ia)(password|passwd|secret|token|api_?key)"
    patterns = [
        ("assign", keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


TEXT_FRAGMENTS = [
    "Token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "0123ABCD",
    HEX[:12],
    *'=: "x😀',
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:4] for span in find_base_spans(text)] == reference_spans(text)


def test_candidates_are_whole_tokens_with_digit_or_inner_uppercase():
    text = f"Plain Wording, short1 camelCased key=ab+cd/12.x== ends2024. é{HEX}"
    actual = [
        (cand.value, covered)
        for _, cand, covered in candidates(text, find_base_spans(text))
    ]
    uncovered = [(value, False) for value in ("camelCased", "ab+cd/12.x==", "ends2024")]
    assert actual == [*uncovered, (HEX, True)]


def test_model_meets_recall_target_and_is_calibrated_on_holdout(spark, model):
    holdout_df = documents(spark, [random_text(400, seed) for seed in range(100, 110)])
    rows = build_labelled_findings(holdout_df, planted=3000, seed=1).collect()
    probs = model.probabilities([Candidate(*row[:3]) for row in rows])
    is_secret = np.array([row.is_secret for row in rows])
    assert np.mean(probs[is_secret] >= model.threshold) >= 0.98
    assert np.mean(probs[~is_secret] >= model.threshold) <= 0.02
    assert (
        np.mean((probs - is_secret) ** 2) < 0.01
        and abs(probs.mean() - is_secret.mean()) < 0.01
    )


def test_redacts_value_in_credential_context_regardless_of_characters(spark, model):
    # These passwords are fake test data.
    passwords = {
        "log in with pwd={} today": "P@ssw0rd!",
        "passphrase: {}": "correcthorsebattery",
        'set passphrase = "{}" there': "correct horse battery",
        "the password is {}, he said": "Tr0ub4dor&3",
        "see db://admin:{}@host/main": "h#nt3r!x",
        'if pwd == "{}": enter()': "S3cr3t!pw",
        "login(pwd={},user=ada)": "x7$Kq2!m",
    }
    benign = [
        "the password is required",
        "a token of thanks",
        "the secret garden",
        "pwd=",
    ]
    docs = documents(
        spark, [*(text.format(value) for text, value in passwords.items()), *benign]
    )
    expected = [*(text.format("[SECRET]") for text in passwords), *benign]
    assert values(redact_secrets(docs, model), "text", "doc_id") == expected


def test_does_not_redact_benign_json_prose_urls_or_code(spark, model):
    texts = [
        json.dumps(
            {"token": None, "rows": [{"n": n} for n in range(1200)]},
            separators=(",", ":"),
        ),
        "token: " + "这是一段很普通的文字，里面没有任何秘密。" * 150,
        "see https://example.com/docs/v2/getting-started",
        "token = tokenizer.next_token()",
        "if password == other: pass",
    ]
    assert (
        values(redact_secrets(documents(spark, texts), model), "text", "doc_id")
        == texts
    )


def test_false_positive_rate_is_low_on_out_of_distribution_code_and_urls(model):
    modules = (
        argparse,
        http.client,
        json,
        logging,
        unittest.case,
        urllib.parse,
        xml.dom.minidom,
    )
    hosts = ["docs.example.org", "www.example.com", "example.net"]
    paths = [
        "3/library/index.html",
        "blog/2021/05/release-notes",
        "api/v1/users",
        "wiki/Route_66",
    ]
    urls = " and ".join(f"https://{host}/{path}" for host in hosts for path in paths)
    record = json.dumps(
        {"userName": "ada", "createdAt": "2024-01-05", "maxRetryCount": 3}
    )
    code = "\n".join(map(inspect.getsource, modules))
    for text, max_fpr in [(code, 0.05), (f"{urls} {record}", 0)]:
        uncovered = [
            cand
            for _, cand, covered in candidates(text, find_base_spans(text))
            if not covered
        ]
        assert (
            len(uncovered) > 12
            and np.mean(model.probabilities(uncovered) >= model.threshold) <= max_fpr
        )


def test_full_text_scan_meets_recall_target(spark, model):
    holdout_df = documents(spark, [random_text(400, seed) for seed in range(100, 110)])
    secrets = build_labelled_findings(holdout_df, planted=3000, seed=1).filter(
        "is_secret"
    )
    scanned_df = scan_secrets(
        secrets.withColumn("text", F.concat("before", "value", "after")), model
    )
    start = F.length("before")
    end = F.length("before") + F.length("value")
    is_detected = F.exists(
        "secrets", lambda span: (span["value_at"] <= start) & (span["end"] >= end)
    )
    assert scanned_df.select(F.avg(is_detected.cast("int"))).first()[0] >= 0.98


def test_ambiguous_value_is_classified_by_context(model):
    prefixes = ["the password is ", "fixed in commit "]
    secret_prob, benign_prob = model.probabilities(
        [Candidate(prefix, "9f3c1e7ab2d4", " ok") for prefix in prefixes]
    )
    assert benign_prob < model.threshold <= secret_prob


def test_numbers_after_phone_numbers_or_uppercase_text_are_rarely_flagged(model):
    rng = np.random.default_rng(1)
    ip_addresses = [".".join(map(str, rng.integers(256, size=4))) for _ in range(20)]
    numbers = [*ip_addresses, *map(str, rng.integers(10**15, 10**16, 20))]
    phones = [f"+1 ({rng.integers(200, 999)}) 555-01{n:02} " for n in range(20)]
    prefixes = [*phones, *(f"{random_text(5, n).upper()} " for n in range(20))]
    negatives = [
        Candidate(prefix, number, " and so")
        for prefix in prefixes
        for number in numbers
    ]
    assert np.mean(model.probabilities(negatives) >= model.threshold) <= 0.02


def test_forward_pass_matches_reference_convolution(model):
    w = model.weights
    codes = np.random.default_rng(2).integers(128, size=secret_model._INPUT_WIDTH)
    patches = [w["embedding"][codes[i : i + 4]].ravel() for i in range(len(codes) - 3)]
    activations = np.array(
        [np.maximum(patch @ w["filters"] + w["filter_bias"], 0) for patch in patches]
    )
    before, value, after = np.split(activations, [20, 60])
    pooled = np.concatenate([before.max(0), value.max(0), after.max(0), value.mean(0)])
    logit = (
        np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0) @ w["output"] + w["bias"]
    )
    assert secret_model._forward(w, codes[None])[-1] == pytest.approx(logit, abs=1e-3)


def test_gradients_match_finite_differences(model):
    weights = {name: layer.astype(float) for name, layer in model.weights.items()}
    rng = np.random.default_rng(1)
    codes = rng.integers(128, size=(6, secret_model._INPUT_WIDTH))
    labels = np.arange(6) % 2

    def compute_loss(name, delta):
        logits = secret_model._forward(weights | {name: weights[name] + delta}, codes)[
            -1
        ]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in secret_model._gradients(weights, codes, labels).items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        loss_diff = compute_loss(name, delta) - compute_loss(name, -delta)
        assert loss_diff == pytest.approx(2 * np.vdot(gradient, delta), 1e-4)


def test_recall_threshold_limits_false_negatives_at_given_confidence():
    assert recall_threshold(np.linspace(0.5, 1, 28), 0.9, 0.95) == 0
    assert recall_threshold(np.linspace(0.5, 1, 29), 0.9, 0.95) == 0.5
    assert recall_threshold(np.arange(100) / 100, 0.9, 0.95) == 0.04


def test_scan_handles_edge_case_rows_and_always_keeps_base_spans(spark, model):
    long_text = random_text(200_000, 1)
    rows = [
        (None, None),
        (None, ""),
        *[(1, f"😀 token={HEX}")] * 2,
        (2, f"{long_text} {KEY * 500}."),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumn("secrets", F.lit("clashes"))
    base_spans = [("assign", 2, 40), ("hex", 8, 40)]
    model_span = ("model", len(long_text) + 1, len(long_text) + 1 + 500 * len(KEY))
    for scanner, model_spans in [
        (model, [model_span]),
        (replace(model, threshold=2.0), []),
    ]:
        actual = (
            scan_secrets(docs, scanner).orderBy("doc_id").select("secrets").collect()
        )
        assert [[span[:3] for span in row.secrets] for row in actual] == [
            [],
            [],
            base_spans,
            base_spans,
            model_spans,
        ]


def test_redacts_only_secrets(spark, model):
    benign = "call 555-0100 on 2024-01-05, or see 192.0.2.17 and report_final_2.pdf"
    docs = documents(spark, [None, "", benign, f'é token = "{HEX}" and Bearer {KEY}.'])
    expected = [None, "", benign, 'é token = "[SECRET]" and Bearer [SECRET].']
    assert values(redact_secrets(docs, model), "text", "doc_id") == expected


def test_training_requires_both_classes(spark):
    schema = "before string, value string, after string, is_secret boolean"
    with pytest.raises(InvalidConfig, match="both"):
        train_secret_model(
            table(spark, schema, [(None, KEY, None, True), ("", "x", "", None)])
        )
