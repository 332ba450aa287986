"""Performance metrics, mostly aggregates over an account's rows.

``row_no`` is any column that increases in booking order. The risk-free rate is assumed to be zero,
and days held in cash are included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.accounting import drawdown
from tickloom.functions.numeric import EPSILON, TRADING_DAYS, annualised


def final_nav(nav: Column, row_no: Column) -> Column:
    """Return the final net asset value (NAV)."""
    return F.max_by(nav, row_no)


def total_return(nav: Column, row_no: Column) -> Column:
    """Compute the return from the first NAV to the last."""
    return F.try_divide(final_nav(nav, row_no), F.min_by(nav, row_no)) - 1.0


def annual_return(nav: Column, row_no: Column) -> Column:
    """Compute the annualised return; null if the total return is below -100%."""
    return yearly_rate(total_return(nav, row_no), F.count("*"))


def yearly_rate(period_return: Column, days: Column) -> Column:
    """Annualise a return earned over ``days`` trading days; null if it is below -100%."""
    return F.when(
        1.0 + period_return >= 0, F.pow(1.0 + period_return, TRADING_DAYS / days) - 1.0
    )


def compound_return(returns: Column) -> Column:
    """Compound ``returns`` into a cumulative return."""
    return F.product(1.0 + returns) - 1.0


def annual_vol(returns: Column) -> Column:
    """Compute the annualised standard deviation of daily returns; null for a single row."""
    return annualised(F.stddev_samp(returns))


def avg_daily_return(returns: Column) -> Column:
    """Compute the mean daily return."""
    return F.avg(returns)


def sharpe(returns: Column) -> Column:
    """Compute the annualised Sharpe ratio; 0 for constant returns, null for a single row."""
    return sharpe_of(avg_daily_return(returns), F.stddev_samp(returns))


def sharpe_of(mean: Column, stddev: Column) -> Column:
    """Compute ``sharpe`` from the mean and sample standard deviation of daily returns."""
    return F.when(stddev < EPSILON, 0.0).otherwise(
        annualised(F.try_divide(mean, stddev))
    )


def max_drawdown(nav: Column, peak_nav: Column) -> Column:
    """Compute the largest peak-to-trough decline; zero or negative."""
    return F.min(drawdown(nav, peak_nav))


def avg_turnover(turnover: Column) -> Column:
    """Compute the mean daily turnover, including days with no trades."""
    return F.avg(turnover)


def total_cost(trade_cost: Column) -> Column:
    """Sum all transaction costs."""
    return F.sum(trade_cost)


def win_rate(returns: Column) -> Column:
    """Compute the fraction of days with a return above the rounding tolerance ``EPSILON``."""
    return F.avg((returns > EPSILON).cast("double"))


def rolling_sharpe(mean: Column, stddev: Column) -> Column:
    """Compute the annualised Sharpe ratio from a rolling mean and standard deviation."""
    return annualised(mean / (stddev + EPSILON))
