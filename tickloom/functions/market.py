"""Returns, volatility and liquidity of clean daily bars. Lookbacks count rows, not days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numeric import EPSILON
from tickloom.functions.windows import ticker_window, rolling

FORWARD_HORIZON = 5
"""Prediction horizon of the forward return, in rows: one trading week."""

VOLUME_LOOKBACK = 20
"""Window size for average daily volume, in rows."""


def lookback_return(close: Column, lookback: int) -> Column:
    """Compute the close-to-close return over the last ``lookback`` rows."""
    return F.try_divide(close, F.lag(close, lookback).over(ticker_window())) - 1.0


def simple_return(close: Column) -> Column:
    """Compute the simple return since the previous close."""
    return lookback_return(close, 1)


def log_return(close: Column) -> Column:
    """Compute the log return since the previous close."""
    return F.log(close) - F.log(F.lag(close).over(ticker_window()))


def forward_return(close: Column, horizon: int = FORWARD_HORIZON) -> Column:
    """Compute the return over the next ``horizon`` rows.

    Use it only as a label: as a signal it would introduce look-ahead bias.
    """
    return F.try_divide(F.lead(close, horizon).over(ticker_window()), close) - 1.0


def label_date(horizon: int = FORWARD_HORIZON) -> Column:
    """Return the date on which a row's forward return becomes known."""
    return F.lead("date", horizon).over(ticker_window())


def dollar_volume(close: Column, volume: Column) -> Column:
    """Compute the dollar value of the shares traded, at the closing price."""
    return close * volume


def adv_shares(volume: Column, lookback: int = VOLUME_LOOKBACK) -> Column:
    """Compute the average daily volume in shares."""
    return rolling(F.sum, volume, lookback) / lookback


def adv_dollars(volume_dollars: Column, lookback: int = VOLUME_LOOKBACK) -> Column:
    """Compute the average daily volume in dollars."""
    return rolling(F.sum, volume_dollars, lookback) / lookback


def rolling_volatility(daily_return: Column, lookback: int) -> Column:
    """Compute the sample standard deviation of the last ``lookback`` daily returns, not annualised."""
    return rolling(F.stddev_samp, daily_return, lookback)


def hl_range(high: Column, low: Column, close: Column) -> Column:
    """Compute the daily high-low range as a fraction of the close."""
    return F.try_divide(high - low, close + EPSILON)
