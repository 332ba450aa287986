"""Queries that ingest, clean, score, export and re-import the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators import cleaning, scopes, sentiment
from tickloom.plans import ingest, stages
from tickloom.queries.common import load_lexicon_classifier
from tickloom.runtime import new_scratch_path
from tickloom.sources.formats import csv_scan_exact, csv_sink
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import OutputWorkspace


def ingest_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the scoped tickers' downloads; report rows read and kept per ticker."""
    inputs = Inputs(spark, data_dir)
    return ingest.ingest_and_clean(
        inputs.run_scopes(), inputs, OutputWorkspace.scratch(spark)
    )


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw daily bars from the stored JSON price responses."""
    return ingest.ingest_bars(
        OutputWorkspace.scratch(spark), Inputs(spark, data_dir).bar_responses()
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw articles from the stored JSON news pages, numbered in page order."""
    return ingest.ingest_news(
        OutputWorkspace.scratch(spark), Inputs(spark, data_dir).news_pages()
    )


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw bars to the tickers and date ranges in the run scopes."""
    inputs = Inputs(spark, data_dir)
    scoped_bars = scopes.filter_by_scopes(inputs.raw_bars(), inputs.run_scopes())
    return scoped_bars.select("ingest_seq", *schemas.BARS.names)


def clean_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily bars and drop invalid rows."""
    return ingest.store_clean_bars(
        OutputWorkspace.scratch(spark), Inputs(spark, data_dir).raw_bars()
    )


def clean_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each article's date and drop duplicates."""
    return ingest.store_clean_news(
        OutputWorkspace.scratch(spark), Inputs(spark, data_dir).raw_news()
    )


def score_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean article's text with its lexicon label and score."""
    inputs = Inputs(spark, data_dir)
    news = cleaning.clean_news(inputs.raw_news(), sifted=True)
    scored_news = stages.store_scored_news(
        OutputWorkspace.scratch(spark), news, load_lexicon_classifier(inputs)
    )
    text = sentiment.article_text(scored_news).alias("text")
    return scored_news.select(
        "ingest_seq", "ticker", "id", "date", text, *schemas.SENTIMENT.names
    )


def neutral_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job without a classifier, giving every clean article neutral sentiment."""
    news = cleaning.clean_news(Inputs(spark, data_dir).raw_news(), sifted=True)
    return stages.store_scored_news(
        OutputWorkspace.scratch(spark), news, classifier=None
    )


def label_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the manually annotated labels and map them to scores."""
    return sentiment.label_to_score(
        Inputs(spark, data_dir).news_labels().select("id", "label")
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sum and count of article scores per ticker and date."""
    inputs = Inputs(spark, data_dir)
    scores = sentiment.article_scores(
        inputs.raw_news(), load_lexicon_classifier(inputs)
    )
    return stages.store_daily_sentiment(OutputWorkspace.scratch(spark), scores)


def news_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw news through CSV. Lossless, except that empty strings become null."""
    raw_news = Inputs(spark, data_dir).raw_news()
    exported = raw_news.select("ingest_seq", "ticker", *schemas.NEWS_ELEMENT.names)
    path = new_scratch_path(spark)
    csv_sink(exported, path)
    return csv_scan_exact(spark, path, exported.schema)
