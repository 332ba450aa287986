"""Research queries that analyse and evaluate the strategy's signals, regimes and trades."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    news_impact,
    regimes,
    round_trips,
    scenarios,
    signal_research,
    skill,
    sweeps,
    trading,
)
from tickloom.operators import portfolio, signals
from tickloom.operators.features import returns_panel
from tickloom.operators.splits import walk_forward_splits
from tickloom.queries.common import default_strategy, market_panel
from tickloom.runtime import checkpointed, spread
from tickloom.schemas import DAILY_SENTIMENT
from tickloom.sources.inputs import Inputs


def signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lookback returns, unclipped z-scores and contributions to combined alpha."""
    return signals.build_signal_breakdown(default_strategy(spark, data_dir).features())


def sizing_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily target weights with their intermediate values and binding constraint."""
    return portfolio.build_sizing_breakdown(default_strategy(spark, data_dir).signals())


def next_session_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per panel row, assigning each article to the next market close."""
    strategy = default_strategy(spark, data_dir)
    bars = news_impact.next_session_sentiment(
        strategy.bars(), strategy.article_scores()
    )
    return returns_panel(bars).select(*DAILY_SENTIMENT.names, "moved_count")


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average returns from five rows before to ten after strongly positive or negative news."""
    return news_impact.news_event_study(default_strategy(spark, data_dir).features())


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's contiguous low- and high-volatility periods."""
    return regimes.regime_spells(signals.with_regime(market_panel(spark, data_dir)))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the universe is volatile, liquid and bullish on each date."""
    return regimes.market_breadth(default_strategy(spark, data_dir).targets())


def regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's profit and risk by regime."""
    return regimes.regime_performance(
        default_strategy(spark, data_dir).ledger("regime")
    )


def signal_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's daily rank information coefficient against next-week returns."""
    return signal_research.signal_rank_ic(default_strategy(spark, data_dir).signals())


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the decay of each signal's predictive power by regime."""
    return signal_research.signal_decay(default_strategy(spark, data_dir).signals())


def alpha_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-week returns by combined alpha quintile for each Friday."""
    return signal_research.alpha_quintile_returns(
        default_strategy(spark, data_dir).signals()
    )


def weekly_top_alphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten liquid tickers by combined alpha for each Friday."""
    return signal_research.weekly_top_alphas(
        default_strategy(spark, data_dir).targets()
    )


def signal_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker with one component of the combined alpha removed at a time."""
    return scenarios.signal_ablation(default_strategy(spark, data_dir).signals())


def news_timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker with same-day news versus only the news available at each close."""
    strategy = default_strategy(spark, data_dir)
    return scenarios.news_timing_comparison(strategy.bars(), strategy.article_scores())


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's metrics for every valid parameter set."""
    configs = sweeps.accepted_configs(Inputs(spark, data_dir).strategy_configs())
    features = default_strategy(spark, data_dir).features(variants=configs.count())
    return sweeps.parameter_sweep(features, configs)


def walk_forward_config_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best in-sample config per ticker and split, and evaluate it out of sample."""
    feature_store = default_strategy(spark, data_dir).features()
    features = checkpointed(feature_store.select("ticker", *sweeps.SWEPT_FEATURES))
    configs = sweeps.accepted_configs(Inputs(spark, data_dir).strategy_configs())
    partitioned_features = spread(
        features, "ticker", grows_to=features.count() * configs.count()
    )
    ledgers = sweeps.sweep_ledgers(partitioned_features, configs)
    return sweeps.walk_forward_config_choice(ledgers, walk_forward_splits(features))


def trade_blotter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy's trades with size, cost and share of average daily volume."""
    return trading.trade_blotter(
        default_strategy(spark, data_dir).ledger("adv_dollars_20d")
    )


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's round trip from entry to exit, with its profit and trading cost."""
    return round_trips.round_trip_trades(default_strategy(spark, data_dir).ledger())


def timing_skill_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each account's timing skill for significance, correcting for multiple comparisons."""
    return skill.timing_skill_test(default_strategy(spark, data_dir).ledger())


def next_rebalance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders each account would place at its next rebalance."""
    return trading.next_rebalance_orders(default_strategy(spark, data_dir).ledger())
