"""Signal clipping and blending by volatility regime."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numeric import clip

RISK_ON, RISK_OFF = "risk_on", "risk_off"

SIGNAL_LIMIT = 3.0
"""Maximum absolute signal value, in standard deviations."""

RegimeWeights = Mapping[str, Sequence[float]]

DEFAULT_REGIME_WEIGHTS: RegimeWeights = {
    RISK_ON: (0.6, 0.2, 0.2),
    RISK_OFF: (0.2, 0.6, 0.2),
}
"""(trend, reversion, sentiment) weights. Low volatility favours trend; high favours reversion."""


def winsorize(value: Column, limit: float = SIGNAL_LIMIT) -> Column:
    """Clip a score to the fixed bounds ``[-limit, limit]``, preserving nulls."""
    return clip(value, -limit, limit)


def volatility_regime(volatility: Column, threshold: Column | float) -> Column:
    """Return ``risk_off`` if daily volatility exceeds the threshold, else ``risk_on``."""
    return F.when(volatility > threshold, RISK_OFF).otherwise(RISK_ON)


def gated_parts(
    regime: Column,
    signals: Sequence[Column],
    weights: RegimeWeights = DEFAULT_REGIME_WEIGHTS,
) -> list[Column]:
    """Weight the trend, reversion and sentiment signals according to each row's regime."""
    return [
        F.when(regime == RISK_ON, on_weight).otherwise(off_weight) * signal
        for signal, on_weight, off_weight in zip(
            signals, weights[RISK_ON], weights[RISK_OFF], strict=True
        )
    ]


def gated_alpha(
    regime: Column,
    signals: Sequence[Column],
    weights: RegimeWeights = DEFAULT_REGIME_WEIGHTS,
    limit: float = SIGNAL_LIMIT,
) -> Column:
    """Return the clipped, regime-weighted sum of the three signals; null if any is null."""
    trend, reversion, sentiment = gated_parts(regime, signals, weights)
    return winsorize(trend + reversion + sentiment, limit)
