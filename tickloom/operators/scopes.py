"""Filtering of tables to a run's tickers and dates using predicate pushdown.

Joining with the scopes gives the correct rows but requires a full scan. The scopes are therefore
also summarised as a few simple predicates that Spark pushes down to prune partitions, buckets,
row groups and pages. If the predicates match the scopes exactly, the join is skipped.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.runtime import broadcast_if_small

MAX_LISTED_SCOPES = 1_000
"""Maximum number of scopes listed in the predicates. Above this, ticker ranges are used."""

MAX_OR_PREDICATES = 8
"""Maximum number of (ticker, date) predicate pairs combined with OR."""


@dataclass(frozen=True)
class Scopes:
    """Filters defined by a ``table`` of ``ticker``, ``start_date`` and ``end_date``.

    A ticker may have several scopes. A scope with a null or an inverted range matches no dates.
    """

    table: DataFrame

    def tickers_of(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ticker has a scope, regardless of date."""
        if self._listed is not None:
            return df.filter(_ticker_in(scope.ticker for scope in self._listed))
        pruned_df = df.filter(
            _any_of(ticker_cond for ticker_cond, _ in self._ticker_ranges)
        )
        return pruned_df.join(self._joinable, "ticker", "left_semi").select(*df.columns)

    def days_of(self, df: DataFrame) -> DataFrame:
        """Keep rows whose date falls within a scope of their ticker, bounds inclusive.

        If a join is needed, a small scopes table is broadcast so that out-of-scope rows are not
        shuffled. With a larger one, Spark splits the skewed partition of a very large ticker.
        """
        predicates, is_exact = self._alternatives
        pruned_df = df.filter(
            _any_of(ticker_cond & date_cond for ticker_cond, date_cond in predicates)
        )
        if is_exact:
            return pruned_df
        ranges = self._joinable.select(F.struct("*").alias("_scope"))
        scope = F.col("_scope")
        in_range = F.col("date").between(scope["start_date"], scope["end_date"])
        return pruned_df.join(
            ranges, (F.col("ticker") == scope["ticker"]) & in_range, "left_semi"
        )

    @cached_property
    def _joinable(self) -> DataFrame:
        """The scopes, with a broadcast hint if their row count is small.

        They are counted because Spark estimates derived scopes to be as large as their source.
        """
        scopes_df = self.table.select("ticker", "start_date", "end_date")
        return (
            broadcast_if_small(scopes_df)
            if self._listed is None
            else F.broadcast(scopes_df)
        )

    @cached_property
    def _in_days(self) -> DataFrame:
        start, end = (F.unix_date(name) for name in ("start_date", "end_date"))
        scopes_df = self.table.filter(F.col("ticker").isNotNull())
        return scopes_df.select("ticker", start.alias("first"), end.alias("last"))

    @cached_property
    def _listed(self) -> list[Row] | None:
        """The scopes collected to the driver, or None if they exceed ``MAX_LISTED_SCOPES``."""
        rows = self._in_days.take(MAX_LISTED_SCOPES + 1)
        return rows if len(rows) <= MAX_LISTED_SCOPES else None

    @cached_property
    def _alternatives(self) -> tuple[list[tuple[Column, Column]], bool]:
        """The (ticker, date) predicate pairs covering all scopes, and whether they are exact.

        Listed scopes are grouped by date range so that a few early ones do not widen every range.
        """
        if self._listed is None:
            return self._ticker_ranges, False
        tickers = defaultdict(list)
        for ticker, start, end in self._listed:
            if start is not None and end is not None and start <= end:
                tickers[start, end].append(ticker)
        periods = sorted(tickers)
        group_size = max(math.ceil(len(periods) / MAX_OR_PREDICATES), 1)
        predicates = []
        for group in (
            periods[i : i + group_size] for i in range(0, len(periods), group_size)
        ):
            ticker_cond = _ticker_in(
                ticker for period in group for ticker in tickers[period]
            )
            predicates.append(
                (ticker_cond, _date_between(group[0][0], max(end for _, end in group)))
            )
        return predicates, group_size == 1

    @cached_property
    def _ticker_ranges(self) -> list[tuple[Column, Column]]:
        """The (ticker, date) range predicates for each ticker range partition of the scopes."""
        partitioned_df = self._in_days.repartitionByRange(MAX_OR_PREDICATES, "ticker")
        bounds = partitioned_df.groupBy(F.spark_partition_id()).agg(
            F.min("ticker"), F.max("ticker"), F.min("first"), F.max("last")
        )
        return [
            (F.col("ticker").between(min_ticker, max_ticker), _date_between(start, end))
            for _, min_ticker, max_ticker, start, end in bounds.collect()
        ]


def filter_by_scopes(df: DataFrame, scopes: DataFrame) -> DataFrame:
    """Keep rows whose date falls within a scope of their ticker, bounds inclusive."""
    return Scopes(scopes).days_of(df)


def _ticker_in(tickers: Iterable[str]) -> Column:
    return F.col("ticker").isin(sorted(set(tickers)))


def _date_between(start: int | None, end: int | None) -> Column:
    bounds = (F.date_from_unix_date(F.lit(day).cast("int")) for day in (start, end))
    return F.col("date").between(*bounds)


def _any_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.or_, predicates, F.lit(False))
