"""Test sentiment scoring with each classifier type. All headlines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.rows import table, collect_sorted_tuples
from tickloom import schemas
from tickloom.models.lexicon import (
    MAX_BROADCAST_TERMS,
    JoinLexiconClassifier,
    LexiconClassifier,
    build_lexicon_classifier,
)
from tickloom.operators.sentiment import article_scores, score_news

WEIGHTS = {"up": 1, "sinks": -2}
TEXT_FRAGMENTS = st.sampled_from(
    ["up", "UP", "sinks", "sin\u212as", " ", "-", "é", "\x00"]
)


def make_headlines(spark, titles):
    return table(spark, "ingest_seq long, title string", enumerate(titles)).coalesce(1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1)
)
def test_lexicon_sums_weights_of_ascii_letter_tokens(texts):
    def expected_label(text):
        total = sum(
            WEIGHTS.get(word.lower(), 0) for word in re.findall("[A-Za-z]+", text)
        )
        return "positive" if total > 0 else "negative" if total < 0 else "neutral"

    assert LexiconClassifier(WEIGHTS)(texts) == [expected_label(text) for text in texts]


def test_empty_lexicon_labels_all_texts_neutral():
    assert LexiconClassifier({})(["up", ""]) == ["neutral", "neutral"]


def test_lexicon_over_broadcast_limit_uses_join_with_same_scores(spark):
    filler_terms = [(f"term{n}", 1) for n in range(MAX_BROADCAST_TERMS)]
    classifier = build_lexicon_classifier(
        table(spark, "term string, weight int", [*filler_terms, *WEIGHTS.items()])
    )
    titles = ["UP", "UP", "up-up sinks", "up é sinks", "sin\u212as", "other", "", None]
    news = make_headlines(spark, titles)
    assert isinstance(classifier, JoinLexiconClassifier)
    assert collect_sorted_tuples(score_news(news, classifier)) == collect_sorted_tuples(
        score_news(news, LexiconClassifier(WEIGHTS))
    )


def test_expensive_classifier_only_receives_cleaned_articles(spark):
    timestamp = "2024-01-01T00:00:00Z"
    articles = [
        ("a", timestamp, "kept"),
        ("a", timestamp, "repeat"),
        ("b", None, "undated"),
    ]
    rows = [(seq, "T", *article) for seq, article in enumerate(articles)]
    raw_news = table(spark, schemas.RAW_NEWS, rows)
    scores = article_scores(
        raw_news, lambda texts: [{"kept. ": "positive"}[text] for text in texts]
    )
    assert collect_sorted_tuples(scores, "sentiment_score") == [(1.0,)]


@pytest.mark.parametrize(("batch_size", "sizes"), [(None, [16, 16, 3]), (20, [20, 15])])
def test_callable_classifier_receives_batches(spark, batch_size, sizes):
    def classifier(texts):
        return [f"POSITIVE {len(texts)}"] * len(texts)

    scored = score_news(make_headlines(spark, ["x"] * 35), classifier, batch_size)
    expected = [(f"positive {size}", 1.0) for size in sizes for _ in range(size)]
    assert [row[2:] for row in collect_sorted_tuples(scored)] == expected


def test_null_label_defaults_to_neutral(spark):
    scored = score_news(make_headlines(spark, ["x"]), lambda texts: [None])
    assert collect_sorted_tuples(scored, "sentiment_label", "sentiment_score") == [
        ("neutral", 0.0)
    ]


@pytest.mark.parametrize(
    ("classifier", "message"),
    [(lambda texts: 1 / 0, "division"), (lambda texts: [], "one label")],
)
def test_classifier_error_fails_job(spark, classifier, message):
    with pytest.raises(PythonException, match=message):
        score_news(make_headlines(spark, ["x"]), classifier).collect()


def test_missing_classifier_defaults_to_neutral_and_warns_once(spark, caplog):
    scored = score_news(make_headlines(spark, ["up", "sinks"]), None)
    assert (
        collect_sorted_tuples(scored, "sentiment_label", "sentiment_score")
        == [("neutral", 0.0)] * 2
    )
    assert caplog.text.count("No sentiment classifier") == 1
