"""Queries that fit a model or solve for a parameter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import scenarios, similarity
from tickloom.models import (
    calibration,
    forecasts,
    hidden_regimes,
    risk_parity,
    text_classifier,
)
from tickloom.models.regime_threshold import fit_regime_threshold
from tickloom.operators.cleaning import clean_news
from tickloom.operators.splits import walk_forward_splits
from tickloom.plans import stages
from tickloom.queries.common import (
    default_strategy,
    build_feed_ledger,
    load_lexicon_classifier,
    market_panel,
    create_workspace_with,
)
from tickloom.runtime import checkpointed, new_scratch_path
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import PANEL

TEST_FROM = date(2023, 1, 1)
"""Default start of the test period. Pooled models train on data available before this date."""


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs whose daily returns have a cosine similarity of at least 0.8."""
    return similarity.approx_similar_tickers(market_panel(spark, data_dir))


def regime_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the volatility regime threshold with k-means (k=2) and return the iteration history."""
    return fit_regime_threshold(market_panel(spark, data_dir))


def hidden_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily probability of the high-volatility state with a hidden Markov model."""
    return hidden_regimes.hidden_regime_model(
        market_panel(spark, data_dir), new_scratch_path(spark)
    )


def vol_target_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each ticker's volatility target so its account has 10% annualised volatility."""
    return calibration.vol_target_calibration(
        default_strategy(spark, data_dir).signals()
    )


def risk_parity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capital weights that give the target feed's accounts equal risk contributions."""
    return risk_parity.risk_parity_allocation(build_feed_ledger(spark, data_dir))


def factor_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's loadings on five common factors and its idiosyncratic risk share."""
    return stages.build_risk_model(
        create_workspace_with(PANEL, market_panel(spark, data_dir))
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a classifier and return test articles with ground-truth, lexicon and model scores."""
    inputs = Inputs(spark, data_dir)
    news = clean_news(inputs.raw_news())
    labels = inputs.news_labels()
    return text_classifier.train_sentiment_classifier(
        news,
        labels,
        load_lexicon_classifier(inputs),
        test_from,
        new_scratch_path(spark),
    )


def walk_forward_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of next week's return per ticker and split, and report test error."""
    alphas = checkpointed(default_strategy(spark, data_dir).signals())
    return forecasts.walk_forward_return_model(alphas, walk_forward_splits(alphas))


def learned_gate_weights(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Fit the signal blend for each regime and compare it with the manually configured blend."""
    return forecasts.learned_gate_weights(
        default_strategy(spark, data_dir).signals(), test_from
    )


def learned_gate_backtest(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Backtest each ticker out of sample with learned and manually configured gate weights."""
    alphas = checkpointed(default_strategy(spark, data_dir).signals())
    gates = {"learned": forecasts.fit_gate(alphas, test_from)}
    return scenarios.gate_comparison(alphas, gates, test_from)


def return_direction_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability that next week's return is positive for each test date."""
    alphas = default_strategy(spark, data_dir).signals()
    return forecasts.return_direction_model(alphas, test_from, new_scratch_path(spark))
