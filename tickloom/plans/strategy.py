"""The full strategy as one lazy plan, from raw feeds to metrics with no intermediate writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.operators.cleaning import clean_scoped_bars
from tickloom.operators.features import feature_store, returns_panel
from tickloom.operators.ledger import position_ledger
from tickloom.operators.metrics import performance_metrics
from tickloom.operators.portfolio import compute_portfolio_targets
from tickloom.operators.sentiment import (
    Classifier,
    article_scores,
    aggregate_daily_sentiment,
)
from tickloom.operators.signals import alpha_signals, with_volatility
from tickloom.operators.validation import REQUIRED_COLUMNS, assert_valid_targets
from tickloom.runtime import spread
from tickloom.sources import workspace as datasets
from tickloom.sources.workspace import OutputWorkspace


@dataclass(frozen=True)
class Strategy:
    """The end-to-end strategy pipeline over raw bars and news for a single configuration.

    The plan through the metrics has four shuffles: one to deduplicate each feed, one to aggregate
    news by day, and one by ticker that all downstream steps reuse. With the lexicon classifier, no
    article text is shuffled. If ``scopes`` is set, only those tickers and dates are processed, and
    the warm-up period starts within each scope.
    """

    raw_bars: DataFrame
    raw_news: DataFrame
    classifier: Classifier | None
    config: StrategyConfig = DEFAULTS
    scopes: DataFrame | None = None

    def bars(self) -> DataFrame:
        """Return the clean bars."""
        return clean_scoped_bars(self.raw_bars, self.scopes)

    def panel(self) -> DataFrame:
        """Compute returns, volatility and liquidity per ticker and date."""
        return returns_panel(self.bars(), self.config)

    def article_scores(self) -> DataFrame:
        """Return the clean articles with their sentiment scores."""
        return article_scores(self.raw_news, self.classifier, self.scopes)

    def bars_with_sentiment(self, variants: int = 1) -> DataFrame:
        """Join the clean bars with daily sentiment and repartition by ticker.

        Both sides are already partitioned by ticker and date after aggregation, so joining before
        the panel's window functions needs no shuffle, whereas joining afterwards would need two.
        """
        joined = feature_store(
            self.bars(), aggregate_daily_sentiment(self.article_scores())
        )
        expanded_row_count = variants * self.raw_bars.count() if variants > 1 else 0
        return spread(joined, "ticker", grows_to=expanded_row_count)

    def features(self, variants: int = 1) -> DataFrame:
        """Compute the features, with partitions sized for ``variants`` copies of each row."""
        panel = returns_panel(self.bars_with_sentiment(variants), self.config)
        return panel.select(*schemas.FEATURES.names)

    def signals(self) -> DataFrame:
        """Return the features with their alpha signals, regime and blended signal."""
        return alpha_signals(self.features(), self.config)

    def targets(self) -> DataFrame:
        """Return the signals with their target weights and execution costs."""
        alphas = alpha_signals(with_volatility(self.features()), self.config)
        return compute_portfolio_targets(alphas, self.config)

    def ledger(self, *extra_columns: str) -> DataFrame:
        """Build each ticker's daily ledger, passing through ``extra_columns`` from the targets."""
        targets = assert_valid_targets(
            self.targets().select(*REQUIRED_COLUMNS, *extra_columns)
        )
        return position_ledger(targets, self.config)

    def metrics(self) -> DataFrame:
        """Compute performance metrics for each account."""
        return performance_metrics(self.ledger())

    def store_ledger(self, workspace: OutputWorkspace) -> DataFrame:
        """Run the plan in one pass and write the ledger as CSV."""
        return workspace.write(datasets.LEDGER_CSV, self.ledger())
