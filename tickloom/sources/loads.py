"""Parquet tables updated through numbered incremental loads.

Tables are partitioned by ``load_no``. Each load overwrites its own partition with only the changed
rows and is committed once Spark writes the success marker. Readers therefore never see a partial
load, and retries are idempotent: an interrupted load is rewritten and a committed load is skipped.
Loads must be applied in ascending order by a single writer.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.errors import InvalidConfig
from tickloom.operators.sieve import key_hash, split_by_bloom_filter
from tickloom.sources.files import is_complete, list_names
from tickloom.sources.formats import empty_table, parquet_scan, parquet_sink

LOAD_NO = "load_no"
"""Partition column identifying the load that wrote a row."""

NO_LOAD = -1
"""Sentinel lower than any valid load number."""

MAX_BROADCAST_KEYS = 4_000_000
"""Maximum number of keys per load to broadcast, as 8-byte hashes."""

MAX_LISTED_DAYS = 100
"""Maximum number of dates to push down as an IN filter. Above this, a range filter is used."""

KeyFilter = Callable[[DataFrame], DataFrame]
"""A filter applied to stored rows at scan time that depends only on their key columns."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in which each load is applied exactly once."""

    spark: SparkSession
    path: str
    schema: StructType

    def commit(self, load_no: int, build_df: Callable[[], DataFrame]) -> None:
        """Write a load's rows. If the load is already committed, ``build_df`` is not called."""
        if not is_complete(self.spark, _partition_path(self.path, load_no)):
            latest = self.latest_load()
            if load_no <= latest:
                raise InvalidConfig(
                    f"a new load of {self.path} needs a number above {latest}"
                )
            df = (
                build_df()
                .select(*self.schema.names)
                .sortWithinPartitions(self._sort_column)
            )
            parquet_sink(df, _partition_path(self.path, load_no))

    def latest_load(self, before: float = math.inf) -> int:
        """Return the latest committed load number, or ``NO_LOAD`` if there is none."""
        return next(self._complete(self.path, before), NO_LOAD)

    def changes(self, *load_nos: int) -> DataFrame:
        """Read the rows written by the given loads."""
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(_partition_path(self.path, load_no) for load_no in load_nos)
        )

    def read(
        self, before: float = math.inf, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to load number ``before``."""
        snapshot_load_no = next(self._complete(self._compacted, before), NO_LOAD)
        load_nos = list(self._complete(self.path, before, after=snapshot_load_no))
        if snapshot_load_no != NO_LOAD:
            snapshot_path = _partition_path(self._compacted, snapshot_load_no)
            base_df = parquet_scan(self.spark, snapshot_path, self._stored_schema)
        elif load_nos:
            base_df = self.changes(load_nos.pop())
        else:
            return empty_table(self.spark, self._stored_schema)
        only = only or (lambda df: df)
        if not load_nos:
            return only(base_df)
        return self._combined(
            only(base_df), only(self.changes(*load_nos)), len(load_nos)
        )

    def compact(self) -> None:
        """Write a sorted snapshot that readers use instead of the individual loads.

        This only adds files, so it can run concurrently with reads and loads.
        """
        latest = self.latest_load()
        snapshot_path = _partition_path(self._compacted, latest)
        if latest != NO_LOAD and not is_complete(self.spark, snapshot_path):
            df = self.read(before=latest + 1)
            parquet_sink(
                df.orderBy(self._sort_column, self.schema.names[0]), snapshot_path
            )

    def _combined(
        self, base_df: DataFrame, changes_df: DataFrame, num_loads: int
    ) -> DataFrame:
        return base_df.unionByName(changes_df)

    def _complete(
        self, folder: str, before: float, after: int = NO_LOAD
    ) -> Iterator[int]:
        """Yield the load numbers of the committed partitions in ``folder``, newest first."""
        name_parts = (name.partition("=") for name in list_names(self.spark, folder))
        for load_no in sorted(
            (int(value) for key, _, value in name_parts if key == LOAD_NO), reverse=True
        ):
            if after < load_no < before and is_complete(
                self.spark, _partition_path(folder, load_no)
            ):
                yield load_no

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema]).add(LOAD_NO, "integer")

    @property
    def _compacted(self) -> str:
        return f"{self.path}/_compacted"

    @property
    def _sort_column(self) -> str:
        """The file sort column. Prefers ``date`` so that scans for recent dates skip most data."""
        return "date" if "date" in self.schema.names else self.schema.names[0]


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A table in which a load's rows replace all earlier rows with the same ``keys``."""

    keys: Sequence[str]

    def versions(self, before: float = math.inf) -> DataFrame:
        """Read all row versions without a join, including superseded rows not yet compacted."""
        return AppendTable(self.spark, self.path, self.schema).read(before)

    def with_previous(self, load_no: int, column: str) -> DataFrame:
        """Read the table as of a load and add ``previous_<column>``, which is null for new keys.

        Requires one row per key. Rows unchanged by the load use their current value as the
        previous value, and nearly all of them avoid a shuffle.
        """
        keys = list(self.keys)
        changes_df = self.changes(load_no)
        previous = F.col(column).alias(f"previous_{column}")
        unmatched_df, candidates_df = split_by_bloom_filter(
            self.read(before=load_no), keys, changes_df.select(key_hash(keys))
        )
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
        ]
        unchanged_df = unmatched_df.unionByName(
            candidates_df.alias("old").join(
                changes_df.alias("new"), join_condition, "anti"
            )
        )
        upserted_df = changes_df.join(
            candidates_df.select(*keys, previous), keys, "left"
        )
        return unchanged_df.select("*", previous).unionByName(upserted_df)

    def _combined(
        self, base_df: DataFrame, changes_df: DataFrame, num_loads: int
    ) -> DataFrame:
        """Upsert changes into the base. Only changes are ranked; the larger base is anti-joined."""
        join_condition = [
            F.col(f"base.{key}").eqNullSafe(F.col(f"later.{key}")) for key in self.keys
        ]
        unchanged_df = base_df.alias("base").join(
            changes_df.alias("later"), join_condition, "left_anti"
        )
        if num_loads > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(LOAD_NO))
            )
            changes_df = (
                changes_df.withColumn("_age", version_rank)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
        return unchanged_df.unionByName(changes_df)


def make_key_filter(keys_df: DataFrame) -> KeyFilter:
    """Build a filter that keeps stored rows matching ``keys_df``, allowing false positives.

    Dates are pushed down to the scan to limit the data read, and key hashes are broadcast to avoid
    a shuffle. If there are too many keys to broadcast, matching is left to a regular join later.
    """

    @cache
    def get_key_stats() -> Row:
        day = (
            F.unix_date("date")
            if "date" in keys_df.columns
            else F.lit(None).cast("int")
        )
        return keys_df.select(F.count("*"), F.sort_array(F.collect_set(day))).first()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        (num_keys, days), date = get_key_stats(), F.col("date")
        if len(days) > MAX_LISTED_DAYS:
            date_bounds = (
                F.date_from_unix_date(F.lit(day)) for day in (days[0], days[-1])
            )
            df = df.filter(date.between(*date_bounds) | date.isNull())
        elif days:
            date_literals = [F.date_from_unix_date(F.lit(day)) for day in days]
            df = df.filter(date.isin(date_literals) | date.isNull())
        if num_keys > MAX_BROADCAST_KEYS:
            return df
        key_hash = F.xxhash64(*keys_df.columns)
        hashes_df = F.broadcast(keys_df.select(key_hash.alias("_wanted")))
        return df.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")

    return filter_by_keys


def _partition_path(folder: str, load_no: int) -> str:
    return f"{folder}/{LOAD_NO}={load_no}"
