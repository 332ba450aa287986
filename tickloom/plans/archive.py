"""An archive of the raw news, uncleaned and partitioned by the month of publication."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.calendar import parse_instant, utc_date
from tickloom.runtime import get_shuffle_partitions

MONTH, UNDATED = "month", "undated"


def archive_news(raw_news: DataFrame, path: str) -> None:
    """Append articles partitioned by UTC ``month`` (e.g. 2023-07), falling back to ``undated``.

    Each UTC month of ``loaded_at`` is treated as one load, and no file mixes loads. Late-arriving
    articles therefore create small files in old partitions, which ``compact_files`` merges.
    """
    load_month = _month_partition(F.col("loaded_at"))
    # Safe to collect to the driver: there is at most one entry per calendar month.
    load_months = raw_news.select(F.sort_array(F.collect_set(load_month))).first()[
        0
    ] or [UNDATED]
    partitions_per_load = math.ceil(
        get_shuffle_partitions(raw_news.sparkSession) / len(load_months)
    )
    partition_offset = partitions_per_load * (
        F.array_position(F.lit(load_months), load_month) - 1
    )
    partition_id = (
        partition_offset + F.pmod(F.hash("ingest_seq"), F.lit(partitions_per_load))
    ).cast("int")
    repartitioned = raw_news.repartitionById(
        partitions_per_load * len(load_months), partition_id
    )
    with_month = repartitioned.withColumn(
        MONTH, _month_partition(parse_instant(F.col("published_utc")))
    )
    with_month.write.mode("append").partitionBy(MONTH).parquet(path)


def _month_partition(timestamp: Column) -> Column:
    return F.coalesce(
        F.substring(utc_date(timestamp).cast("string"), 1, 7), F.lit(UNDATED)
    )
