"""Alpha signals, volatility regime and combined alpha for every row of a feature store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, Settings, StrategyConfig, get_regime_weights
from tickloom.functions import signals
from tickloom.functions.market import lookback_return
from tickloom.functions.windows import forward_fill
from tickloom.operators.cleaning import sort_by_ticker_and_time
from tickloom.operators.rolling import with_rolling_zscore
from tickloom.schemas import DAY_KEY, SIGNALS

SIGNAL_COLUMNS = [*SIGNALS, "regime", "alpha_combined"]
REPORT_COLUMNS = [*DAY_KEY, *SIGNAL_COLUMNS]

VOLATILITY = "_volatility"

_ZSCORE_COLUMNS = ["z_trend", "z_reversion", "z_sentiment"]
_CONTRIBUTION_COLUMNS = ["trend_part", "reversion_part", "sentiment_part"]


def last_known_volatility(panel: DataFrame) -> Column:
    """Return the ticker's forward-filled daily volatility, or 0 before the first observation."""
    return (
        F.col(VOLATILITY)
        if VOLATILITY in panel.columns
        else forward_fill(F.col("vol_21d"))
    )


def with_volatility(panel: DataFrame) -> DataFrame:
    """Add ``last_known_volatility`` as the ``VOLATILITY`` column for reuse downstream."""
    return panel.withColumn(VOLATILITY, last_known_volatility(panel))


def with_regime(panel: DataFrame, config: Settings = DEFAULTS) -> DataFrame:
    """Add each row's volatility ``regime``. A ticker's initial regime is ``risk_on``."""
    regime = signals.volatility_regime(
        last_known_volatility(panel), config.vol_regime_threshold
    )
    return panel.withColumn("regime", regime)


def blend_signals(config: Settings = DEFAULTS, without: str | None = None) -> Column:
    """Combine the three signals using regime weights, setting the ``without`` signal to 0."""
    values = [F.lit(0.0) if name == without else F.col(name) for name in SIGNALS]
    return signals.gated_alpha(
        F.col("regime"), values, get_regime_weights(config), config.signal_limit
    )


def with_combined_alpha(alphas: DataFrame, config: Settings = DEFAULTS) -> DataFrame:
    """Add the result of ``blend_signals`` as ``alpha_combined``."""
    return alphas.withColumn("alpha_combined", blend_signals(config))


def with_zscores(features: DataFrame, config: StrategyConfig = DEFAULTS) -> DataFrame:
    """Add ``z_trend``, ``z_reversion`` and ``z_sentiment``, the signals before clipping.

    These are per-ticker rolling z-scores of momentum, short-term reversal and daily news sentiment.
    """
    close = F.col("close")
    return with_rolling_zscore(
        features,
        config.z_window,
        z_trend=lookback_return(close, config.mom_lookback),
        z_reversion=-lookback_return(close, config.rev_lookback),
        z_sentiment=F.zeroifnull("sent_mean"),
    )


def with_signals(features: DataFrame, config: StrategyConfig = DEFAULTS) -> DataFrame:
    """Add ``alpha_trend``, ``alpha_reversion`` and ``alpha_sentiment``, the clipped z-scores."""
    return (
        with_zscores(features, config)
        .withColumns(clip_zscores(config))
        .drop(*_ZSCORE_COLUMNS)
    )


def alpha_signals(features: DataFrame, config: StrategyConfig = DEFAULTS) -> DataFrame:
    """Add the three signals, the regime and the combined alpha, without look-ahead."""
    alphas = with_combined_alpha(
        with_signals(with_regime(features, config), config), config
    )
    return alphas.select(*features.columns, *SIGNAL_COLUMNS)


def build_signal_breakdown(
    features: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Break the combined alpha down into lookback returns, raw z-scores and signal contributions."""
    returns = {
        f"return_{lookback}": lookback_return(F.col("close"), lookback)
        for lookback in (config.mom_lookback, config.rev_lookback)
    }
    clipped = list(clip_zscores(config).values())
    contributions = signals.gated_parts(
        F.col("regime"), clipped, get_regime_weights(config)
    )
    return with_zscores(
        with_regime(features.withColumns(returns), config), config
    ).select(
        *DAY_KEY,
        *returns,
        *_ZSCORE_COLUMNS,
        *(
            column.alias(name)
            for column, name in zip(contributions, _CONTRIBUTION_COLUMNS, strict=True)
        ),
    )


def build_alpha_report(alphas: DataFrame) -> DataFrame:
    """Build the analyst report from the available report columns, sorted by ticker and date."""
    return sort_by_ticker_and_time(
        alphas.select(*(name for name in REPORT_COLUMNS if name in alphas.columns))
    )


def clip_zscores(config: Settings = DEFAULTS) -> dict[str, Column]:
    """Map each signal name to its z-score, clipped to the signal limit."""
    pairs = zip(SIGNALS, _ZSCORE_COLUMNS, strict=True)
    return {
        signal: signals.winsorize(F.col(zscore), config.signal_limit)
        for signal, zscore in pairs
    }
