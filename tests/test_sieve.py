"""Test that rows needing no deduplication bypass the shuffle without changing the results."""

import pytest

from tests.compare import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.rows import MONDAY, table
from tickloom import schemas
from tickloom.operators import sieve
from tickloom.operators.cleaning import clean_market, clean_news
from tickloom.queries import ingestion, strategy
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import CLEAN_NEWS


def articles(spark):
    """Build 510 synthetic articles: 500 distinct IDs, ten of which appear twice."""
    rows = [
        (seq, "T", str(seq % 500), f"{MONDAY}T12:00:00Z", f"No. {seq}")
        for seq in range(510)
    ]
    return table(spark, schemas.RAW_NEWS, rows)


@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS])
def test_dedup_prefilter_preserves_results_even_when_saturated(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    inputs = Inputs(spark, awkward_dir)
    for clean, feed in [
        (clean_market, inputs.raw_bars()),
        (clean_news, inputs.raw_news()),
    ]:
        assert_same_rows(clean(feed, sifted=True), clean(feed))


@pytest.mark.parametrize("query", [strategy.feature_store, ingestion.score_news])
def test_scoring_jobs_shuffle_small_fraction_of_text_rows(
    large, sample_dir, stored_plans, query
):
    query(large, sample_dir)
    text_dfs = [df for df in stored_plans.values() if "title" in df.columns]
    n_shuffled = sum(count_shuffled_rows(df, "title") for df in text_dfs)
    assert 0 < n_shuffled < Inputs(large, sample_dir).raw_news().count() / 5
