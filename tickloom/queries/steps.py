"""Queries that expose individual steps of a stage, for tracing how a value is derived.

Spark prunes unused columns, so each query computes only what its step requires.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.config import DEFAULTS
from tickloom.functions import market
from tickloom.functions.signals import winsorize as clip_score
from tickloom.operators import cleaning, metrics, portfolio, sentiment, signals
from tickloom.queries.common import (
    clean_bars,
    default_strategy,
    build_feed_ledger,
    market_panel,
)
from tickloom.runtime import new_scratch_path
from tickloom.schemas import DAY_KEY
from tickloom.sources import formats
from tickloom.sources.inputs import Inputs


def _select_from_bars(spark: SparkSession, data_dir: str, **step: Column) -> DataFrame:
    return clean_bars(spark, data_dir).withColumns(step).select(*DAY_KEY, *step)


def _select_from_targets(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return default_strategy(spark, data_dir).targets().select(*DAY_KEY, column)


def _select_from_sizing(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    alphas = default_strategy(spark, data_dir).signals()
    return portfolio.build_sizing_breakdown(alphas).select(*DAY_KEY, column)


def _select_from_ledger(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return metrics.with_drawdown(build_feed_ledger(spark, data_dir)).select(
        "ingest_seq", *DAY_KEY, column
    )


def _select_from_metrics(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return performance_metrics(spark, data_dir).select("ticker", column)


# Reading and writing


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target feed with its declared schema."""
    return formats.parquet_scan(
        spark, f"{data_dir}/target_feed.parquet", schemas.TARGET_FEED
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns panel as Parquet and read it back."""
    path = new_scratch_path(spark)
    formats.parquet_sink(market_panel(spark, data_dir), path)
    return formats.parquet_scan(spark, path, schemas.PANEL)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns panel as CSV and read it back."""
    path = new_scratch_path(spark)
    formats.csv_sink(market_panel(spark, data_dir), path)
    return formats.csv_scan(spark, path, schemas.PANEL)


def metrics_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the target feed's metrics as JSON to ten decimal places and read them back."""
    path = new_scratch_path(spark)
    report = performance_metrics(spark, data_dir)
    formats.metrics_json_sink(report, path)
    return formats.json_scan(spark, path, report.schema)


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the clean bars by ticker and date."""
    return cleaning.sort_by_ticker_and_time(clean_bars(spark, data_dir))


# Cleaning


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bars by ticker and date, keeping the first record even if invalid."""
    deduped_bars = cleaning.dedup_bars(Inputs(spark, data_dir).raw_bars())
    return deduped_bars.select("ingest_seq", *schemas.BARS.names)


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars with valid values, without deduplicating."""
    valid_df = cleaning.filter_valid_bars(Inputs(spark, data_dir).raw_bars())
    return valid_df.select("ingest_seq", *schemas.BARS.names)


def news_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw article's timestamp and UTC date, or null if parsing fails."""
    parsed_news = cleaning.parse_news_dates(Inputs(spark, data_dir).raw_news())
    return parsed_news.select("ingest_seq", *DAY_KEY, "published_utc")


def fill_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise missing values in each text column of the raw articles."""
    normalised_news = cleaning.normalise_missing_text(
        Inputs(spark, data_dir).raw_news()
    )
    return normalised_news.select(
        "ingest_seq", "ticker", "title", "description", "article_url", "id"
    )


def dedup_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles per ticker, keeping the first record even if undated."""
    normalised_news = cleaning.normalise_missing_text(
        Inputs(spark, data_dir).raw_news()
    )
    return cleaning.dedup_news(normalised_news).select(
        "ingest_seq", "ticker", "id", "title"
    )


def project_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns needed for scoring from dated articles, without deduplicating."""
    return cleaning.project_news(
        cleaning.normalise_news(Inputs(spark, data_dir).raw_news())
    )


# Market features


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return since the previous close."""
    return _select_from_bars(
        spark, data_dir, ret_1d=market.simple_return(F.col("close"))
    )


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return."""
    return _select_from_bars(
        spark, data_dir, logret_1d=market.log_return(F.col("close"))
    )


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's forward return over the next five rows."""
    return _select_from_bars(
        spark, data_dir, fwd_ret_5d=market.forward_return(F.col("close"))
    )


def lookback_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return over the trend signal's lookback window."""
    return_expr = market.lookback_return(F.col("close"), DEFAULTS.mom_lookback)
    return _select_from_bars(spark, data_dir, return_20=return_expr)


def dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's dollar volume."""
    dollar_volume_expr = market.dollar_volume(F.col("close"), F.col("volume"))
    return _select_from_bars(spark, data_dir, dollar_volume=dollar_volume_expr)


def hl_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range as a fraction of its close."""
    range_expr = market.hl_range(F.col("high"), F.col("low"), F.col("close"))
    return _select_from_bars(spark, data_dir, hl_range=range_expr)


def adv_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's average daily volume in shares."""
    return market_panel(spark, data_dir).select(*DAY_KEY, "adv_shares_20d")


def adv_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's average daily volume in dollars."""
    return market_panel(spark, data_dir).select(*DAY_KEY, "adv_dollars_20d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's rolling daily volatility, or null during warm-up."""
    return market_panel(spark, data_dir).select(*DAY_KEY, "vol_21d")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's forward-filled volatility, or 0 during warm-up."""
    panel = market_panel(spark, data_dir)
    return panel.select(
        *DAY_KEY, signals.last_known_volatility(panel).alias("volatility")
    )


# Sentiment and signals


def news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier input text for each clean article."""
    news = cleaning.clean_news(Inputs(spark, data_dir).raw_news())
    return news.select(
        "ingest_seq", *DAY_KEY, sentiment.article_text(news).alias("text")
    )


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the panel and clean news without writing any datasets."""
    strategy = default_strategy(spark, data_dir)
    news = cleaning.clean_news(strategy.raw_news)
    return sentiment.build_sentiment_features(
        strategy.panel(), news, strategy.classifier
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60-row z-scores of trend, reversion and sentiment, before clipping."""
    zscores = signals.with_zscores(default_strategy(spark, data_dir).features())
    return zscores.select(*DAY_KEY, "z_trend", "z_reversion", "z_sentiment")


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment z-score before and after clipping."""
    clipped = clip_score(F.col("z_sentiment")).alias("alpha_sentiment")
    return rolling_zscore(spark, data_dir).select(*DAY_KEY, "z_sentiment", clipped)


def alpha_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend signal: the clipped z-score of the 20-row return."""
    return _select_from_targets(spark, data_dir, "alpha_trend")


def alpha_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reversion signal: the negated, clipped z-score of the 5-row return."""
    return _select_from_targets(spark, data_dir, "alpha_reversion")


def alpha_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment signal: the clipped z-score of the daily mean article score."""
    return _select_from_targets(spark, data_dir, "alpha_sentiment")


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each panel row as low volatility (risk_on) or high volatility (risk_off)."""
    return signals.with_regime(market_panel(spark, data_dir)).select(*DAY_KEY, "regime")


def gated_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three signals using the weights for each day's regime."""
    return _select_from_targets(spark, data_dir, "alpha_combined")


# Position sizing


def liquidity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ticker meets the liquidity threshold on each day."""
    return _select_from_targets(spark, data_dir, "liquidity_ok")


def sigmoid_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base weight derived from the combined alpha."""
    return _select_from_sizing(spark, data_dir, "base_weight")


def vol_target_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility-targeting scale factor applied to each day's weight."""
    return _select_from_sizing(spark, data_dir, "vol_scale")


def target_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target weight after applying the volatility and liquidity limits."""
    return _select_from_targets(spark, data_dir, "target_weight_raw")


def execution_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily execution cost in basis points."""
    return _select_from_targets(spark, data_dir, "exec_cost_bps")


# Target feed ledger


def capped_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position weight after each row, subject to the turnover cap."""
    return _select_from_ledger(spark, data_dir, "position_weight")


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of capital traded on each row."""
    return _select_from_ledger(spark, data_dir, "turnover")


def trade_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading cost for each row."""
    return _select_from_ledger(spark, data_dir, "trade_cost")


def nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net asset value after each row."""
    return _select_from_ledger(spark, data_dir, "nav")


def strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's return for each row."""
    return _select_from_ledger(spark, data_dir, "strategy_ret_1d")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's drawdown from its running peak for each row."""
    return _select_from_ledger(spark, data_dir, "drawdown")


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's Sharpe ratio over a rolling 63-row window."""
    tearsheet_series = metrics.build_tearsheet_series(
        build_feed_ledger(spark, data_dir)
    )
    return tearsheet_series.select("ingest_seq", *DAY_KEY, "rolling_sharpe_63d")


# Target feed metrics


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's row count and all ten performance metrics."""
    return metrics.performance_metrics(build_feed_ledger(spark, data_dir))


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's return from its first row to its last."""
    return _select_from_metrics(spark, data_dir, "total_return")


def annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's annualised return."""
    return _select_from_metrics(spark, data_dir, "annual_return")


def annual_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's annualised volatility."""
    return _select_from_metrics(spark, data_dir, "annual_vol")


def sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's Sharpe ratio."""
    return _select_from_metrics(spark, data_dir, "sharpe")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's maximum drawdown."""
    return _select_from_metrics(spark, data_dir, "max_drawdown")


def avg_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's mean daily turnover."""
    return _select_from_metrics(spark, data_dir, "avg_turnover")


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's total trading cost."""
    return _select_from_metrics(spark, data_dir, "total_cost")


def final_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's final net asset value."""
    return _select_from_metrics(spark, data_dir, "final_nav")


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's fraction of days with a positive return."""
    return _select_from_metrics(spark, data_dir, "win_rate")


def avg_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's mean daily return."""
    return _select_from_metrics(spark, data_dir, "avg_daily_return")
