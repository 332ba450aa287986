"""Read and write Parquet datasets bucketed by ticker.

Rows are assigned to buckets by ticker hash, and each bucket file is sorted by ticker and date.
Downstream jobs can run windows and aggregations by ticker without a shuffle and write their output
with the same bucketing. Filters on ticker benefit from bucket pruning.

Spark only reads bucketing metadata from its catalog, so the bucket count is stored in a marker file
and the dataset is temporarily registered as an external table while it is written or opened. Other
readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.copies import get_ingest_order_columns
from tickloom.runtime import get_shuffle_partitions, spread
from tickloom.schemas import DAY_KEY
from tickloom.sources.files import list_names, qualify_path, touch
from tickloom.sources.formats import (
    BUCKET_MARKER,
    PARQUET_CODEC,
    empty_table,
    parquet_scan,
    parquet_sink,
    make_overwrite_writer,
)


def bucketed_sink(rows: DataFrame, path: str) -> None:
    """Write a dataset bucketed by ticker, with one sorted file per shuffle partition.

    Input that already has this partitioning is not shuffled again. A single task writes all rows
    for a ticker, so only use this when the calendar or a validation check bounds that row count.
    """
    spark = rows.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    writer = make_overwrite_writer(spread(rows, "ticker"), path).bucketBy(
        num_buckets, "ticker"
    )
    with _temporary_table_name(spark) as table_name:
        sorted_writer = writer.sortBy(*DAY_KEY, *get_ingest_order_columns(rows))
        sorted_writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(spark, path),
            compression=PARQUET_CODEC,
        )
    if any(name.startswith("part-") for name in list_names(spark, path)):
        touch(spark, f"{path}/{BUCKET_MARKER}{num_buckets}")
    else:
        # Empty buckets produce no files, so write an empty Parquet file to preserve the schema.
        parquet_sink(empty_table(spark, rows.schema), path)


def bucketed_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset, as a bucketed table if it was written by ``bucketed_sink``."""
    markers = [
        name for name in list_names(spark, path) if name.startswith(BUCKET_MARKER)
    ]
    if not markers:
        return parquet_scan(spark, path, schema)
    schema_ddl = (schema or parquet_scan(spark, path).schema).toNullable().toDDL()
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY (ticker) SORTED BY ({', '.join(DAY_KEY)})"
            f" INTO {int(markers[0].removeprefix(BUCKET_MARKER))} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External table files are preserved."""
    table_name = f"tickloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
