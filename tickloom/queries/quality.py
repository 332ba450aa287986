"""Data quality and coverage queries for the input feeds."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import bar_quality, news_quality, profiles
from tickloom.operators.sentiment import article_scores, aggregate_daily_sentiment
from tickloom.plans.ingest import quarantine_bars
from tickloom.queries.common import (
    clean_bars,
    default_strategy,
    load_lexicon_classifier,
    market_panel,
)
from tickloom.schemas import BAR_VALUES
from tickloom.sources.inputs import Inputs
from tickloom.sources.responses import parse_news_pages
from tickloom.sources.workspace import OutputWorkspace


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw bars with their rejection reasons."""
    raw_bars = Inputs(spark, data_dir).raw_bars()
    return quarantine_bars(OutputWorkspace.scratch(spark), raw_bars).drop(*BAR_VALUES)


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean bars with an inverted range, a price jump, a stale price or a weekend date."""
    return bar_quality.suspect_bars(clean_bars(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a ticker has no clean bar."""
    return bar_quality.bar_gaps(Inputs(spark, data_dir).raw_bars())


def forward_fill_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to a common calendar and forward-fill close and volatility."""
    return bar_quality.forward_fill_panel(clean_bars(spark, data_dir))


def rebalance_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's rebalance dates for every supported frequency."""
    return bar_quality.rebalance_days(market_panel(spark, data_dir))


def skipped_rebalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly rebalances that are skipped because the Friday bar is missing."""
    return bar_quality.skipped_rebalances(market_panel(spark, data_dir))


def news_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, duplicate, undated, incomplete and late raw articles per ticker."""
    return news_quality.news_quality_report(Inputs(spark, data_dir).raw_news())


def news_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticker's paginated news download is complete or must be refetched."""
    return news_quality.news_paging_audit(
        parse_news_pages(Inputs(spark, data_dir).news_pages())
    )


def unmatched_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's news coverage in the feature store, with reasons for unmatched news."""
    strategy = default_strategy(spark, data_dir)
    return news_quality.unmatched_news(
        aggregate_daily_sentiment(strategy.article_scores()), strategy.panel()
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of lexicon predictions against the manual labels."""
    inputs = Inputs(spark, data_dir)
    scored_news = article_scores(inputs.raw_news(), load_lexicon_classifier(inputs))
    return news_quality.classifier_agreement(scored_news, inputs.news_labels())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of returns, volatility, liquidity and daily range."""
    return profiles.approx_feature_quantiles(market_panel(spark, data_dir))


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article and ticker counts per month, per year and overall."""
    return profiles.approx_news_coverage(Inputs(spark, data_dir).raw_news())
