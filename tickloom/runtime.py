"""Spark helpers for sessions, scratch storage, partitioning, and broadcast and collect limits."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.errors import InvalidConfig

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 500_000

ROWS_PER_TASK = 1_000_000
"""Approximate number of numeric rows that one task can sort several times without spilling."""

_MAX_WAVES = 100

MAX_SORT_BYTES_SETTING = "spark.tickloom.maxSortBytes"
_DEFAULT_MAX_SORT_BYTES = 256 << 20

# Estimated sort memory per row and per field, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 48, 8

# Streaming state grows with the number of tickers, so it needs a disk-backed state store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window functions are CPU-intensive, so even small partitions benefit from their own core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **_ROCKSDB_STATE_CONFIG,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One plan can exceed the default 100 entries, and eviction forces recompilation and warm-up.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Other sessions also work, in any time zone."""
    builder = SparkSession.builder.appName("tickloom")
    builder = builder.config(map={**_SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise InvalidConfig(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tickloom-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for new streams started in the block.

    Spark's default store keeps all state on the heap. Explicit session settings take precedence.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str, grows_to: int = 0) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` before a CPU-intensive transformation.

    Adaptive execution coalesces partitions by size alone; an explicit count prevents this.
    If the transformation fans out, pass the expected output row count as ``grows_to`` to scale
    the number of partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    multiplier = min(math.ceil(grows_to / (num_partitions * ROWS_PER_TASK)), _MAX_WAVES)
    return rows.repartition(num_partitions * max(multiplier, 1), *keys)


def sort_with_sized_partitions(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort ``rows`` for output, using enough partitions to sort each in memory.

    ``orderBy`` is limited to the session's shuffle partition count, so a large table spills and
    is written to disk twice. Estimating the size costs one pass over the string columns with
    partial aggregation.
    """
    spark = rows.sparkSession
    string_columns = [
        field.name for field in rows.schema if field.dataType == StringType()
    ]
    string_bytes = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns
    )
    fixed_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    estimated_bytes = rows.agg(F.sum(sum(string_bytes, fixed_bytes))).first()[0] or 0
    max_sort_bytes = int(
        spark.conf.get(MAX_SORT_BYTES_SETTING, str(_DEFAULT_MAX_SORT_BYTES))
    )
    num_partitions = math.ceil(estimated_bytes / max_sort_bytes)
    if num_partitions <= get_shuffle_partitions(spark):
        return rows.orderBy(*sort_columns)
    return rows.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit. Expects a narrow, stored table."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``InvalidConfig`` if the count exceeds ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise InvalidConfig(f"expected at most {limit:,} {description}")
    return collected
