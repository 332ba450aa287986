"""Tests that quality counts match a reference and cutoffs limit false rejections on held-out data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_by_id, documents, random_text
from tests.rows import table, collect_sorted_tuples, values
from tickloom.llm.binomial import clopper_pearson_upper_bound
from tickloom.llm.quality import (
    apply_cutoffs,
    calibrate_cutoffs,
    evaluate_quality,
    measure_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"
METRICS_SCHEMA = "doc_id long, stratum string, severity double, base_failed boolean"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(text.count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    ]


def test_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab#|😀\xa0   \n\n\t\r\v", k=size)) for size in range(300)
    ]
    unique_prefix = " ".join(f"w{n}" for n in range(30))
    texts += [
        None,
        "a a a",
        "a a a a",
        random_text(49, 1),
        random_text(50, 1),
        random_text(150_000, 2),
    ]
    texts += [f"{unique_prefix} {'x ' * 30}", f"{unique_prefix} {'x ' * 31}"]
    docs_df = (
        documents(spark, texts).repartition(2).withColumn("n_words", F.lit("clashes"))
    )
    metrics_df = measure_quality(docs_df)
    for row in metrics_df.collect():
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(row.text or "")
    assert not re.search(
        "Python|Pandas", metrics_df._jdf.queryExecution().executedPlan().toString()
    )


def test_binomial_cdf_at_clopper_pearson_bound_equals_alpha(spark):
    cases = [
        (0, 1),
        (0, 59),
        (3, 20),
        (21, 22),
        (25, 400),
        (900, 20_000),
        (0, 0),
        (5, 5),
    ]
    df = table(
        spark,
        "place long, k long, n long",
        [(i, *case) for i, case in enumerate(cases)],
    )
    *bounds, no_trials_bound, all_events_bound = values(
        df, clopper_pearson_upper_bound(df.k, df.n, F.lit(0.01)), "place"
    )
    assert no_trials_bound == all_events_bound == 1
    for (k, n), p in zip(cases, bounds):
        log_probs = [
            math.log(math.comb(n, j)) + j * math.log(p) + (n - j) * math.log1p(-p)
            for j in range(k + 1)
        ]
        assert math.fsum(map(math.exp, log_probs)) == pytest.approx(0.01, rel=1e-6)


def test_cutoffs_limit_false_rejection_rate_per_stratum(spark):
    """The classes overlap, so minimizing total errors alone would reject too many good documents."""
    rng, rows, labels = random.Random(2), [], []
    strata = [("x", 1, 2000), (None, 3, 2000), ("y", 1, 140), ("z", 1, 140)]
    for stratum, scale, n_labelled in strata:
        for i in range(4000):
            is_good = i % 2
            labels += [(len(rows), is_good)] * (i < n_labelled)
            severity = scale * rng.lognormvariate(0.5 - is_good / 2, 0.3)
            rows.append((len(rows), stratum, severity, False))
    metrics_df = table(spark, METRICS_SCHEMA, rows)
    duplicated_labels_df = table(spark, LABELS_SCHEMA, labels + labels + [(0, None)])
    cutoffs_df = calibrate_cutoffs(metrics_df, duplicated_labels_df).cache()
    actual = collect_by_id(cutoffs_df, "stratum")
    assert {name for name, row in actual.items() if row.pooled} == {"y", "z"}
    assert actual["x"].n_good == 1000 and actual["y"].n_good == 140
    assert actual[None].cutoff > 2 * actual["x"].cutoff
    assert all(row.risk_bound <= 0.05 for row in actual.values())

    held_out_df = apply_cutoffs(metrics_df, cutoffs_df).where(
        F.col("doc_id") % 4000 >= 2000
    )
    pass_rates_df = held_out_df.groupBy("stratum", F.col("doc_id") % 2).agg(
        F.avg(F.col("kept").cast("int"))
    )
    for stratum, is_good, pass_rate in pass_rates_df.collect():
        assert (
            pass_rate >= 0.95
            if is_good
            else pass_rate < (0.99 if stratum in ("y", "z") else 0.75)
        )


def test_cutoff_matches_exhaustive_search(spark):
    def find_best_cutoff(good_scores, bad_scores, alpha):
        candidates = []
        for level in range(-16, 42):
            cutoff = 2 ** (level / 8) if level < 41 else math.inf
            n, (good_rejected, bad_rejected) = len(good_scores), (
                sum(x > cutoff for x in scores) for scores in (good_scores, bad_scores)
            )
            p_value = sum(
                math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                for k in range(good_rejected + 1)
            )
            if p_value <= alpha or cutoff == math.inf:
                candidates.append(
                    (good_rejected - bad_rejected, abs(level), cutoff, good_rejected)
                )
        return min(candidates)[2:]

    # Stratum "a" is limited by the risk bound, "b" minimizes errors, and "c" has too few labels.
    rng = random.Random(3)
    rows = []
    labels = []
    expected = []
    for stratum, size, log_means in [
        ("a", 400, (0, 0.3)),
        ("b", 200, (0.5, 3)),
        ("c", 30, (0, 2)),
    ]:
        good_scores, bad_scores = (
            [rng.lognormvariate(mu, 0.3) for _ in range(size)] for mu in log_means
        )
        for i, severity in enumerate(good_scores + bad_scores):
            labels.append((len(rows), int(i < size)))
            rows.append((len(rows), stratum, severity, False))
        expected.append((stratum, *find_best_cutoff(good_scores, bad_scores, 0.05 / 3)))
    cutoffs_df = calibrate_cutoffs(
        table(spark, METRICS_SCHEMA, rows), table(spark, LABELS_SCHEMA, labels)
    )
    actual = collect_sorted_tuples(cutoffs_df, "stratum", "cutoff", "good_rejected")
    assert actual == [
        (name, pytest.approx(cutoff), good_rejected)
        for name, cutoff, good_rejected in expected
    ]


def test_keeps_document_with_severity_equal_to_cutoff(spark):
    rows = [(0, "x", 2.0, False), (1, "x", 2.01, False), (2, "new", 9.0, False)]
    metrics_df = table(spark, METRICS_SCHEMA, rows)
    cutoffs_df = table(
        spark, "stratum string, cutoff double, risk_bound double", [("x", 2.0, 0.01)]
    )
    assert values(apply_cutoffs(metrics_df, cutoffs_df), "kept", "doc_id") == [
        True,
        False,
        True,
    ]


def test_only_base_rules_apply_without_labels(spark):
    noisy_text = random_text(60, 1).replace(" ", "### ")
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, noisy_text), (None, noisy_text), (1, None, "aa"), (2, "", "aa")],
    )
    evaluated_df = evaluate_quality(
        docs_df.withColumn("stratum", F.lit(1)), table(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_tuples(evaluated_df, "doc_id", "kept") == [
        (None, True),
        (None, True),
        (1, False),
        (2, False),
    ]
