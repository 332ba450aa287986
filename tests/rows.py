"""Helpers for building and collecting small test DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.config import DEFAULTS

MONDAY = date(2024, 1, 1)
FRIDAY = date(2024, 1, 5)


def arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def config_table(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build one strategy config row per override of the defaults, with IDs starting at 0."""
    rows = [
        asdict(DEFAULTS) | {"config_id": i, **override}
        for i, override in enumerate(overrides)
    ]
    return table(spark, schemas.STRATEGY_CONFIGS, rows)


def values(df: DataFrame, column: Column | str, *order_by: str) -> list:
    """Collect one column as a list, sorted by ``order_by`` if given."""
    projected_df = df.withColumn(
        "picked", df[column] if isinstance(column, str) else column
    )
    ordered_df = projected_df.orderBy(*order_by) if order_by else projected_df
    return ordered_df.select("picked").toArrow()["picked"].to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    projected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in projected_df.orderBy(*projected_df.columns).collect()]


def weekdays(count: int, start: date = MONDAY) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start``."""
    days = (start + timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]
