"""Input loading and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.lexicon import build_lexicon_classifier
from tickloom.operators.cleaning import clean_market
from tickloom.operators.features import returns_panel
from tickloom.operators.ledger import position_ledger
from tickloom.operators.sentiment import Classifier
from tickloom.operators.validation import filter_valid_targets
from tickloom.plans.strategy import Strategy
from tickloom.runtime import spread
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import Dataset, OutputWorkspace


def load_lexicon_classifier(inputs: Inputs) -> Classifier:
    """Build a lexicon classifier from the sentiment terms in ``inputs``."""
    return build_lexicon_classifier(inputs.sentiment_terms())


def default_strategy(spark: SparkSession, data_dir: str) -> Strategy:
    """Build a strategy from the raw feeds and lexicon in ``data_dir`` with the default config."""
    inputs = Inputs(spark, data_dir)
    return Strategy(
        inputs.raw_bars(), inputs.raw_news(), load_lexicon_classifier(inputs)
    )


def clean_bars(spark: SparkSession, data_dir: str, sifted: bool = False) -> DataFrame:
    """Load and clean the raw bars in ``data_dir``."""
    return clean_market(Inputs(spark, data_dir).raw_bars(), sifted)


def market_panel(spark: SparkSession, data_dir: str, sifted: bool = False) -> DataFrame:
    """Build the returns panel from the bars in ``data_dir``."""
    return returns_panel(spread(clean_bars(spark, data_dir, sifted), "ticker"))


def load_feed_targets(
    spark: SparkSession, data_dir: str, variants: int = 1
) -> DataFrame:
    """Load the valid target feed rows, with partitions sized for ``variants`` copies of each."""
    return filter_valid_targets(Inputs(spark, data_dir).target_feed(), variants)


def build_feed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the position ledger from the target feed in ``data_dir``."""
    return position_ledger(load_feed_targets(spark, data_dir).drop("close"))


def create_workspace_with(dataset: Dataset, df: DataFrame) -> OutputWorkspace:
    """Create a scratch workspace seeded with ``df`` as a job's input ``dataset``."""
    workspace = OutputWorkspace.scratch(df.sparkSession)
    workspace.write(dataset, df)
    return workspace
