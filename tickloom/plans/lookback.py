"""Read each ticker's stored history from a start date, plus a lookback window before it.

A ``start_dates`` DataFrame holds one ``start_date`` per ticker. The date predicates are pushed down
to the scans, so older history is not read.
"""

from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.scopes import Scopes
from tickloom.runtime import checkpointed
from tickloom.sources.loads import NO_LOAD, KeyFilter

# Lookbacks are measured in rows. This many calendar days almost always cover the required rows,
# allowing for holidays and gaps.
_DAYS_PER_ROW, _SPARE_DAYS = 2, 10


class VersionedTable(Protocol):
    """A table keyed by ticker and date and versioned by load, such as an ``UpsertTable``."""

    def latest_load(self, before: float) -> int:
        """Return the latest committed load number less than ``before``, or ``NO_LOAD``."""

    def read(self, before: float, only: KeyFilter | None = None) -> DataFrame:
        """Read the snapshot preceding load ``before``."""


def get_start_dates(df: DataFrame) -> DataFrame:
    """Return each ticker's earliest date in ``df`` as ``start_date``."""
    return checkpointed(df.groupBy("ticker").agg(F.min("date").alias("start_date")))


def make_start_date_filter(start_dates: DataFrame) -> KeyFilter:
    """Build a filter that keeps each ticker's rows on or after its start date."""
    return Scopes(start_dates.withColumn("end_date", _date_literal(date.max))).days_of


def get_latest_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows per ticker, ranked by ``_age`` (1 is the most recent)."""
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("date"))
    )
    return df.withColumn("_age", recency_rank).filter(F.col("_age") <= n_rows)


def read_rows_from_start(
    table: VersionedTable, before: int, start_dates: DataFrame
) -> DataFrame:
    """Read each ticker's rows from its start date, in the snapshot preceding load ``before``."""
    return table.read(before, make_start_date_filter(start_dates))


def read_lookback_rows(
    table: VersionedTable, before: int, start_dates: DataFrame, n_rows: int
) -> DataFrame:
    """Read up to ``n_rows`` rows immediately before each ticker's start date.

    A narrow date range is scanned first. The full history is read only for tickers with too few
    rows in that range, for example after a trading suspension.
    """
    if table.latest_load(before) == NO_LOAD:
        return table.read(before)

    def read_latest(tickers: DataFrame, min_date: Column) -> DataFrame:
        date_range = {"start_date": min_date, "end_date": F.date_sub("start_date", 1)}
        return get_latest_rows(
            table.read(before, Scopes(tickers.withColumns(date_range)).days_of), n_rows
        )

    scan_start = F.date_sub("start_date", _DAYS_PER_ROW * n_rows + _SPARE_DAYS)
    recent_rows = checkpointed(read_latest(start_dates, scan_start))
    sparse_tickers = checkpointed(
        start_dates.join(
            recent_rows.filter(F.col("_age") == n_rows), "ticker", "left_anti"
        )
    )
    full_lookbacks = recent_rows.join(sparse_tickers, "ticker", "left_anti")
    return full_lookbacks.unionByName(
        read_latest(sparse_tickers, _date_literal(date.min))
    ).drop("_age")


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")
