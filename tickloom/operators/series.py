"""Running aggregates over ordered rows, with support for heavily skewed keys.

A window sends all rows of a key to one task. That is the cheapest plan for small keys, but does
not scale under skew. ``Series.split`` detects skewed keys, if any, and splits their rows into
ordered segments of bounded size. The other methods then compute within each segment and combine
the results using one summary row per segment. Results are the same with or without splitting, and
only the rows of skewed keys are read more than once.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.windows import expanding_window
from tickloom.runtime import broadcast_if_small, checkpointed

SEGMENT = "_segment"
"""Segment ID column added by ``Series.split``. IDs increase with the sort order of the split."""

_UNSPLIT_SEGMENT = -1

MAX_ROWS_SETTING = "spark.tickloom.maxSeriesRows"
_DEFAULT_MAX_ROWS = 500_000

# Well below the default row limit, so each task gets several segments and hashing balances them.
_SEGMENT_ROWS = 20_000


def get_max_series_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(rows.sparkSession.conf.get(MAX_ROWS_SETTING, str(_DEFAULT_MAX_ROWS)))


def has_split_series(rows: DataFrame) -> bool:
    """Return whether any series in ``rows`` was split into segments."""
    return SEGMENT in rows.columns


def is_in_split_series() -> Column:
    """Return a predicate matching the rows of a segmented table that belong to a split series."""
    return F.col(SEGMENT) != _UNSPLIT_SEGMENT


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` from a series' first row to the current row, ignoring nulls.

    ``combine`` merges the partial aggregates of two adjacent row ranges.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> Self:
        """Return a copy whose window frame ends at the previous row."""
        return replace(self, last_row=-1)

    def overall(self) -> Self:
        """Return a copy whose window frame covers the whole series."""
        return replace(self, last_row=Window.unboundedFollowing)

    @property
    def is_overall(self) -> bool:
        """Whether the aggregate covers the whole series."""
        return self.last_row == Window.unboundedFollowing

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate within each partition of ``window``."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of ``value``."""
    return RunningAggregate(value, F.sum, operator.add)


def running_count() -> RunningAggregate:
    """Return the cumulative row count."""
    return running_sum(F.lit(1))


def running_product(value: Column) -> RunningAggregate:
    """Return the cumulative product of ``value``."""
    return RunningAggregate(value, F.product, operator.mul)


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return the cumulative minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


def running_last(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` up to the current row."""
    return RunningAggregate(
        value, lambda column: F.last(column, ignorenulls=True), lambda _, right: right
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by non-null ``keys`` and sorted by ``order``, which must break every tie."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def split(self, rows: DataFrame) -> DataFrame:
        """Split series that exceed the per-task row limit into segments.

        Detecting skewed keys takes one pre-aggregated pass over the key columns.
        """
        rows, keys = rows.drop(SEGMENT), list(self.keys)
        skewed_counts = (
            rows.groupBy(keys)
            .count()
            .filter(F.col("count") > get_max_series_rows(rows))
        )
        if skewed_counts.isEmpty():
            return rows
        skewed_keys = broadcast_if_small(checkpointed(skewed_counts.select(keys)))
        unskewed, skewed = (
            rows.join(skewed_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        segmented = unskewed.withColumn(SEGMENT, F.lit(_UNSPLIT_SEGMENT)).unionByName(
            self._cut(skewed)
        )
        return segmented.select(*rows.columns, SEGMENT)

    def resplit(self, rows: DataFrame) -> DataFrame:
        """Recompute segments for rows already split on the same keys in a different sort order."""
        if not has_split_series(rows):
            return rows
        return rows.filter(~is_in_split_series()).unionByName(
            self._cut(rows.filter(is_in_split_series()))
        )

    def groups(self, rows: DataFrame) -> list[str]:
        """Return the partition columns: the keys, plus the segment ID if present."""
        return [*self.keys, SEGMENT] if has_split_series(rows) else list(self.keys)

    def segments(self) -> WindowSpec:
        """Return the window spec for a table with one row per segment."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def attach(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table with a few rows per key to ``rows``, replicating it per segment."""
        if has_split_series(rows):
            segments = (
                rows.filter(is_in_split_series()).select(*self.groups(rows)).distinct()
            )
            replicated = segments.join(lookup, list(self.keys))
            lookup = replicated.unionByName(
                lookup.withColumn(SEGMENT, F.lit(_UNSPLIT_SEGMENT))
            )
        return rows.join(lookup, self.groups(rows), how)

    def accumulate(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate, named after its keyword."""
        window = Window.partitionBy(*self.groups(rows)).orderBy(*self.order)
        if not has_split_series(rows):
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        def merge_partials(name: str, agg: RunningAggregate) -> Column:
            carried = F.col("_carried")[name]
            partial = F.col(name)
            if agg.is_overall:
                return F.coalesce(carried, partial)
            return F.coalesce(agg.combine(carried, partial), carried, partial)

        # Checkpoint the summaries, or the query plan would double in size with every call.
        summaries = checkpointed(
            self._carried_totals(rows.filter(is_in_split_series()), window, aggregates)
        )
        return (
            rows.join(summaries, self.groups(rows), "left")
            .withColumns({name: agg.over(window) for name, agg in aggregates.items()})
            .withColumns(
                {name: merge_partials(name, agg) for name, agg in aggregates.items()}
            )
            .drop("_carried")
        )

    def with_average_rank(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based rank by the first ``order`` column; ties get their average rank."""
        order_column = self.order[0]
        window = Window.partitionBy(*self.groups(rows)).orderBy(order_column)
        local_rank = (F.rank().over(window) + F.count("*").over(window)) / 2
        if not has_split_series(rows):
            return rows.withColumn(name, local_rank)
        group_keys = [*self.groups(rows), order_column]
        tie_window = Window.partitionBy(*self.keys, order_column)
        average_rank = (
            F.min("first").over(tie_window) + F.max("last").over(tie_window)
        ) / 2
        ranks = (
            self.accumulate(rows.filter(is_in_split_series()), _place=running_count())
            .groupBy(*group_keys)
            .agg(F.min("_place").alias("first"), F.max("_place").alias("last"))
            .select(*group_keys, average_rank.alias(name))
        )
        return rows.join(ranks, group_keys, "left").withColumn(
            name, F.coalesce(name, local_rank)
        )

    def _cut(self, rows: DataFrame) -> DataFrame:
        sort_columns = [*self.keys, *self.order]
        sorted_rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        segment_size = min(_SEGMENT_ROWS, get_max_series_rows(rows))
        segment_id = F.floor(F.monotonically_increasing_id() / segment_size)
        # Range boundaries are resampled on every evaluation, so checkpoint to keep segments stable.
        return checkpointed(sorted_rows.withColumn(SEGMENT, segment_id))

    def _carried_totals(
        self,
        rows: DataFrame,
        window: WindowSpec,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Compute the aggregate values that each segment carries over from the other segments."""
        partials = [
            agg.aggregate(agg.value).over(expanding_window(window)).alias(name)
            for name, agg in aggregates.items()
        ]
        is_last = F.lead(F.lit(True)).over(window).isNull()
        summaries = rows.select(
            *self.groups(rows), *partials, is_last.alias("_last")
        ).filter("_last")

        def aggregate_segments(name: str, agg: RunningAggregate) -> Column:
            segment_agg = replace(
                agg if agg.is_overall else agg.before(), value=F.col(name)
            )
            return segment_agg.over(self.segments()).alias(name)

        carried = F.struct(
            *(aggregate_segments(name, agg) for name, agg in aggregates.items())
        )
        return summaries.select(*self.groups(rows), carried.alias("_carried"))
