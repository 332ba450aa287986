"""Daily accounting expressions for an account that holds one instrument and cash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BPS_PER_UNIT = 10_000.0


def step_toward_target(
    weight: Column, target: Column, max_change: Column | float
) -> Column:
    """Move ``weight`` toward ``target`` by at most ``max_change``, without overshooting."""
    return F.least(F.greatest(target, weight - max_change), weight + max_change)


def turnover(weight: Column, previous_weight: Column) -> Column:
    """Return the fraction of capital traded."""
    return F.abs(weight - previous_weight)


def trade_cost(
    capital: Column | float, traded_fraction: Column, cost_bps: Column
) -> Column:
    """Return the transaction cost of trading ``traded_fraction`` of ``capital``."""
    return capital * traded_fraction * cost_bps / BPS_PER_UNIT


def strategy_return(nav: Column, previous_nav: Column) -> Column:
    """Compute the account's return, or 0 if the previous NAV is null (first row) or zero."""
    return F.coalesce(F.try_divide(nav, previous_nav) - 1.0, F.lit(0.0))


def drawdown(nav: Column, peak_nav: Column) -> Column:
    """Return the drawdown from peak NAV as a negative fraction, or null if the peak is 0."""
    return F.try_divide(nav, peak_nav) - 1.0
