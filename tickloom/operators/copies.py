"""Deduplication that keeps the first ingested row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.operators.sieve import key_hash, split_by_bloom_filter

FILE_POSITION = "file_position"

# Column sets that can define a feed's ingest order, most explicit first.
_INGEST_ORDER_COLUMNS = (["ingest_seq"], ["response_id", "element_no"], [FILE_POSITION])


def get_ingest_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that define the ingest order of ``df``; empty if there are none."""
    columns = set(df.columns)
    return next(
        (names for names in _INGEST_ORDER_COLUMNS if columns.issuperset(names)), []
    )


def first_value_aggregates(
    df: DataFrame, keys: Sequence[str], among: Column | None = None
) -> list[Column]:
    """Build aggregates that take each non-key column from the earliest row of a group.

    If ``among`` is given, only rows matching that predicate are considered.
    """
    order_cols = _get_dedup_order(df, keys)
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    if among is not None:
        sort_key = F.when(among, sort_key)
    return [
        F.min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], sifted: bool = False
) -> DataFrame:
    """Return the earliest row for each key, treating null keys as equal.

    Duplicates are dropped before the shuffle, however skewed a key is. Numeric values use a hash
    aggregate. String values would force a sort aggregate, so they use a cheaper top-1 window.

    With ``sifted``, an extra pass builds a Bloom filter of duplicate keys, and rows that miss it
    skip the shuffle. This helps if ``df`` is cheap to rescan and no later step groups by key.
    """
    if sifted:
        duplicate_hashes = df.groupBy(key_hash(keys)).count().filter(F.col("count") > 1)
        unique_df, candidates_df = split_by_bloom_filter(df, keys, duplicate_hashes)
        return unique_df.unionByName(deduplicate_keep_first(candidates_df, keys))
    if not any(
        field.dataType == StringType() for field in df.schema if field.name not in keys
    ):
        return (
            df.groupBy(*keys).agg(*first_value_aggregates(df, keys)).select(*df.columns)
        )
    # The sort is fastest when the highest-cardinality key comes first.
    window = Window.partitionBy(*reversed(keys)).orderBy(*_get_dedup_order(df, keys))
    ranked_df = df.withColumn("_copy_no", F.row_number().over(window))
    return ranked_df.filter(F.col("_copy_no") == 1).drop("_copy_no")


def _get_dedup_order(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ingest order columns, else non-key columns, so results don't vary by partitioning."""
    return get_ingest_order_columns(df) or [
        name for name in df.columns if name not in keys
    ]
