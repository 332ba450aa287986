"""CSV, Parquet and JSON I/O. Writers overwrite existing datasets; readers never infer types."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickloom import schemas
from tickloom.errors import InvalidConfig, MissingInput
from tickloom.operators.copies import FILE_POSITION
from tickloom.sources.files import exists, list_names

METRIC_DECIMALS = 10

PARQUET_CODEC = "zstd"
"""Compresses text much better than Spark's default codec, at about the same speed."""

RUN_MARKER = "_RUN-"
"""Name prefix of the empty marker file that identifies the run that wrote a dataset."""

BUCKET_MARKER = "_BUCKETS-"
"""Name prefix of the empty marker file that records a dataset's bucket count."""

# Entries allowed in a dataset directory: part files, markers, their checksums and staging output.
_DATASET_FILE = re.compile(
    rf"\.?(part-|_SUCCESS|{RUN_MARKER}|{BUCKET_MARKER}|_temporary|__magic|spark-staging-)"
)

# RFC 4180 with a header. Spark's defaults would escape quotes with a backslash, trim whitespace
# and end a record at a line break inside quotes.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "timeZone": "UTC"}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Defaults to U+0000, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multi-line files are not splittable, and this is roughly the row limit of a spreadsheet.
    "maxRecordsPerFile": 1_000_000,
}
# Higher compression levels are several times slower and gain little on numeric columns.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInput`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInput(f"there is no dataset at {path}")
    return path


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def csv_scan_exact(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files whose header exactly matches ``schema``.

    Empty fields are read as null, except in non-nullable string columns. Disabling ``multi_line``
    makes files splittable, but fields must not contain line breaks.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS).schema(schema)
    df = reader.csv(require_path(spark, path), multiLine=multi_line)
    non_nullable_columns = [field.name for field in schema if not field.nullable]
    return df.fillna("", non_nullable_columns)


def csv_scan(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read the ``schema`` columns present in the CSV header, regardless of their order."""
    header = (
        spark.read.options(**_CSV_READ_OPTIONS).csv(require_path(spark, path)).columns
    )
    declared_fields = {field.name: field for field in schema if field.name in header}
    file_schema = StructType(
        [declared_fields.get(name, StructField(name, StringType())) for name in header]
    )
    return csv_scan_exact(spark, path, file_schema, multi_line).select(*declared_fields)


def with_file_position(rows: DataFrame) -> DataFrame:
    """Add an ingest order column to a file scan, based on file path and position in the file."""
    position = F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("row"),
    )
    return rows.withColumn(FILE_POSITION, position)


def csv_sink(rows: DataFrame, path: str) -> None:
    """Write CSV that round-trips through ``csv_scan``. Empty output still includes the header."""
    make_overwrite_writer(rows, path).options(**_CSV_WRITE_OPTIONS).csv(path)


def gzip_csv_sink(rows: DataFrame, path: str) -> None:
    """Write the ``csv_sink`` format as ``.csv.gz`` files, which the same readers support."""
    make_overwrite_writer(rows, path).options(
        **_CSV_WRITE_OPTIONS, **_GZIP_OPTIONS
    ).csv(path)


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset. Passing ``schema`` avoids opening any file before the job runs."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_path(spark, path))


def parquet_sink(rows: DataFrame, path: str) -> None:
    """Write a Parquet dataset."""
    make_overwrite_writer(rows, path).parquet(path, compression=PARQUET_CODEC)


def json_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one JSON object per line."""
    return spark.read.schema(schema).json(require_path(spark, path), mode="FAILFAST")


def json_sink(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    make_overwrite_writer(rows, path).json(path, ignoreNullFields=False)


def metrics_json_sink(metrics: DataFrame, path: str) -> None:
    """Write one JSON object per ticker, with metrics rounded to ten decimal places."""
    double_columns = [
        field.name for field in metrics.schema if field.dataType == DoubleType()
    ]
    json_sink(
        metrics.withColumns(
            {name: F.round(name, METRIC_DECIMALS) for name in double_columns}
        ),
        path,
    )


def ticker_files_scan(
    spark: SparkSession, folder: str, suffix: str, schema: StructType
) -> DataFrame:
    """Read per-ticker CSV files named ``<ticker><suffix>`` into a DataFrame with a ticker column.

    Files with other suffixes are ignored. File names are percent-decoded. A leading dot or
    underscore must be percent-encoded, because Spark treats such files as hidden.
    """
    file_schema = StructType([field for field in schema if field != schemas.TICKER])
    reader = spark.read.options(
        **_CSV_READ_OPTIONS, pathGlobFilter=f"*{suffix}"
    ).schema(file_schema)
    # Decode twice: Spark reports the name as part of a URI, which adds a second layer of encoding.
    name = F.col("_metadata.file_name")
    for _ in range(2):
        name = F.coalesce(
            F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name
        )
    ticker = F.left(name, F.length(name) - len(suffix))
    return reader.csv(require_path(spark, folder)).select(
        ticker.alias("ticker"), *file_schema.names
    )


def make_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after validating that ``path`` has only dataset files."""
    for name in list_names(rows.sparkSession, path):
        if not _DATASET_FILE.match(name):
            raise InvalidConfig(
                f"{path} is not a dataset that can be replaced: it holds {name}"
            )
    return rows.write.mode("overwrite")
