"""Queries that replay the stored feeds through a streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries.common import load_lexicon_classifier
from tickloom.runtime import new_scratch_path
from tickloom.sources.inputs import Inputs
from tickloom.streaming.accounts import LedgerStream, LiveTargetStream
from tickloom.streaming.alerts import RegimeAlertStream
from tickloom.streaming.feeds import (
    CleanBarStream,
    DailySentimentStream,
    NewsPageStream,
)
from tickloom.streaming.replay import replay


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw bars as they arrive."""
    job = CleanBarStream(spark, new_scratch_path(spark))
    return replay(job, Inputs(spark, data_dir).raw_bars())


def stream_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean articles from JSON news pages as they arrive."""
    job = NewsPageStream(spark, new_scratch_path(spark))
    return replay(job, Inputs(spark, data_dir).news_pages())


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily sentiment incrementally as articles arrive."""
    inputs = Inputs(spark, data_dir)
    job = DailySentimentStream(
        spark, new_scratch_path(spark), load_lexicon_classifier(inputs)
    )
    return replay(job, inputs.raw_news())


def stream_live_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's latest signal and target weight from the bar and news streams."""
    inputs = Inputs(spark, data_dir)
    job = LiveTargetStream(
        spark, new_scratch_path(spark), load_lexicon_classifier(inputs)
    )
    return replay(job, inputs.raw_bars(), inputs.raw_news())


def stream_regime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a ticker's volatility regime changes."""
    job = RegimeAlertStream(spark, new_scratch_path(spark))
    return replay(job, Inputs(spark, data_dir).raw_bars())


def stream_position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ledger as target rows arrive."""
    job = LedgerStream(spark, new_scratch_path(spark))
    return replay(job, Inputs(spark, data_dir).target_feed())
