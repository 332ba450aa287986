"""Long-only position sizing and execution costs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numeric import annualised, clip

VOLATILITY_FLOOR = 1e-6
"""Volatility at or below this indicates missing data or a trading halt, not low risk."""

# Extra slippage scales with daily volatility, capped at STRESS_SLIPPAGE_BPS at STRESS_VOLATILITY.
STRESS_SLIPPAGE_BPS = 10.0
STRESS_VOLATILITY = 0.03


def liquidity_flag(adv_dollars: Column, min_adv: Column | float) -> Column:
    """Return 1 if average daily dollar volume is at least ``min_adv``, else 0; null counts as 0."""
    return (F.coalesce(adv_dollars, F.lit(0.0)) >= min_adv).cast("long")


def sigmoid_weight(alpha: Column, max_position: Column | float) -> Column:
    """Map a signal to a weight with a sigmoid; a null signal gives half of ``max_position``."""
    return max_position / (1.0 + F.exp(-F.coalesce(alpha, F.lit(0.0))))


def vol_target_scale(volatility: Column, target_vol: Column | float) -> Column:
    """Return the position scale for an annual volatility target, capped at 1 to avoid leverage."""
    annual_vol = annualised(volatility)
    scale = clip(F.try_divide(F.lit(target_vol), annual_vol), 0.0, 1.0)
    return F.when(annual_vol > VOLATILITY_FLOOR, scale).otherwise(0.0)


def target_weight(base_weight: Column, scale: Column, liquidity_ok: Column) -> Column:
    """Return the scaled weight for liquid tickers, otherwise 0."""
    return F.when(liquidity_ok == 1, base_weight * scale).otherwise(0.0)


def execution_cost(
    volatility: Column,
    base_bps: Column | float,
    slippage_bps: Column | float,
    stress_bps: float = STRESS_SLIPPAGE_BPS,
    stress_volatility: float = STRESS_VOLATILITY,
) -> Column:
    """Compute the trade cost in basis points: commission, slippage and a volatility surcharge."""
    stress_factor = clip(volatility / stress_volatility, 0.0, 1.0)
    return base_bps + slippage_bps + stress_bps * stress_factor
