"""Compact the small files left in a Parquet dataset by repeated loads, without changing the data.

Partitions are rewritten with dynamic partition overwrite. This replaces directories one at a time,
so a failure during the commit can lose a partition. To allow recovery, rows are first copied to a
hidden staging directory next to the dataset, from which the next compaction restores any missing
rows. No other job may write to the dataset during compaction.
"""

import logging
from collections.abc import Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.errors import InvalidConfig, MissingInput
from tickloom.runtime import broadcast_if_small, checkpointed
from tickloom.sources import files

logger = logging.getLogger(__name__)

MAX_FILE_ROWS = 1_000_000

_PARTITION_BATCH_SIZE = 500
_RESTORED = "_RESTORED"


def compact_files(
    spark: SparkSession, path: str, max_file_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Rewrite partitions that need compaction and return file and row counts per partition.

    A partition is skipped if no file exceeds ``max_file_rows`` and it has either a single file or,
    when several are required, at most twice the minimum number. An unpartitioned dataset is treated
    as one partition. The report holds the partition columns as strings and the before/after counts.

    Raises:
        InvalidConfig: if a directory to be rewritten contains anything other than Spark data files.
    """
    if max_file_rows < 1:
        raise InvalidConfig(
            f"a file must be allowed at least one row, not {max_file_rows}"
        )
    path = files.qualify_path(spark, path)
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise InvalidConfig(
            f"{path} belongs to a stream, which keeps a list of its files"
        )
    _recover_interrupted_compactions(spark, path, max_file_rows)
    by = _partition_columns(spark, path)
    if by is None:
        raise MissingInput(f"there is no dataset at {path}")

    df = _open(spark, path, by)
    stats_before = _get_partition_stats(df, by, "before")
    min_files = F.ceil(F.col("_rows") / max_file_rows)
    max_files = F.when(min_files > 1, 2 * min_files).otherwise(1)
    to_compact = stats_before.filter(
        (F.col("_files") > max_files) | (F.col("_largest") > max_file_rows)
    )
    folders = (
        unquote(row[0]) for row in to_compact.select("_folder").toLocalIterator()
    )
    while batch := list(islice(folders, _PARTITION_BATCH_SIZE)):
        for folder in batch:
            _require_only_data_files(spark, folder, is_partition=bool(by))
        batch_df = spark.read.schema(df.schema).option("basePath", path).parquet(*batch)
        _replace(batch_df, path, by, max_file_rows)

    stats_after = _get_partition_stats(
        spark.read.schema(df.schema).parquet(path), by, "after"
    )
    agg_exprs = [
        F.sum(F.when(F.col("_time") == phase, F.col(f"_{metric}"))).alias(
            f"{metric}_{phase}"
        )
        for metric in ("files", "rows")
        for phase in ("before", "after")
    ]
    return stats_before.union(stats_after).groupBy(*by).agg(*agg_exprs)


def _replace(rows: DataFrame, path: str, by: Sequence[str], max_file_rows: int) -> None:
    """Stage ``rows``, then overwrite their partitions. The staged data is kept on failure."""
    spark = rows.sparkSession
    with files.passing_folder(spark, _staging_prefix(path)) as staging_path:
        rows.write.partitionBy(*by).parquet(staging_path)
        _publish(
            spark.read.schema(rows.schema).parquet(staging_path),
            path,
            by,
            max_file_rows,
        )


def _publish(rows: DataFrame, path: str, by: Sequence[str], max_file_rows: int) -> None:
    """Overwrite partitions, salting each by its target file count to avoid straggler tasks."""
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    rows = rows.withColumns({"_partition": _partition_values(by), "_draw": salt})
    file_counts = rows.groupBy("_partition").agg(
        F.ceil(F.count("*") / max_file_rows).alias("_shares")
    )
    salted_df = rows.join(broadcast_if_small(checkpointed(file_counts)), "_partition")
    salted_df = salted_df.repartition("_partition", F.pmod("_draw", "_shares"))
    writer = (
        salted_df.drop("_partition", "_draw", "_shares")
        .write.mode("overwrite")
        .partitionBy(*by)
    )
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=max_file_rows
    ).parquet(path)


def _recover_interrupted_compactions(
    spark: SparkSession, path: str, max_file_rows: int
) -> None:
    """Restore missing rows from the staging directories left by interrupted compactions."""
    parent, _, prefix = _staging_prefix(path).rpartition("/")
    for name in files.list_names(spark, parent):
        staging_path = f"{parent}/{name}"
        if not name.startswith(prefix) or files.exists(
            spark, f"{staging_path}/{_RESTORED}"
        ):
            continue
        by = _partition_columns(spark, staging_path)
        if by is not None and files.is_complete(spark, staging_path):
            recovered_df = staged_df = _open(spark, staging_path, by)
            if _partition_columns(spark, path) is not None:
                staged_partitions = staged_df.select(
                    _partition_values(by).alias("_drafted")
                ).distinct()
                is_staged = _partition_values(by) == F.col("_drafted")
                existing_df = _open(spark, path, by).join(
                    staged_partitions, is_staged, "left_semi"
                )
                existing_df = staged_df.limit(0).unionByName(
                    existing_df, allowMissingColumns=True
                )
                missing_df = staged_df.exceptAll(existing_df.select(*staged_df.columns))
                recovered_df = existing_df.unionByName(
                    missing_df, allowMissingColumns=True
                )
            _replace(recovered_df, path, by, max_file_rows)
        files.touch(spark, f"{staging_path}/{_RESTORED}")
        logger.warning(
            "A stopped compaction left %s, which is no longer needed", staging_path
        )


def _staging_prefix(path: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.compaction-"


def _partition_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the discovered partition columns, or None if the dataset has no data files."""
    if not files.exists(spark, path):
        return None
    probe_df = spark.read.schema("_absent int").parquet(path)
    return probe_df.columns[1:] if probe_df.inputFiles() else None


def _partition_values(by: Sequence[str]) -> Column:
    return F.array(*by).cast("array<string>")


def _open(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame:
    """Read with a merged schema and string partition columns, so 007 is not rewritten as 7."""
    merged_schema = spark.read.parquet(path, mergeSchema=True).drop(*by).schema
    partition_fields = (StructField(name, StringType()) for name in by)
    return spark.read.schema(StructType([*merged_schema, *partition_fields])).parquet(
        path
    )


def _get_partition_stats(df: DataFrame, by: Sequence[str], phase: str) -> DataFrame:
    """Return each partition's directory, file count, row count and maximum rows per file."""
    per_file = df.groupBy(*by, F.col("_metadata.file_path").alias("_file"))
    return checkpointed(
        per_file.agg(F.count("*").alias("_own"))
        .groupBy(*by, F.regexp_replace("_file", "/[^/]*$", ""))
        .agg(F.count("*"), F.sum("_own"), F.max("_own"), F.lit(phase))
        .toDF(*by, "_folder", "_files", "_rows", "_largest", "_time")
    )


def _require_only_data_files(
    spark: SparkSession, folder: str, is_partition: bool
) -> None:
    allowed_prefixes = ("part-",) if is_partition else ("part-", files.SUCCESS_MARKER)
    for name in files.list_names(spark, folder):
        if not name.removeprefix(".").startswith(allowed_prefixes):
            raise InvalidConfig(
                f"{folder} cannot be compacted, as that would lose {name}"
            )
