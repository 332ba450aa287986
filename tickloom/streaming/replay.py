"""Utilities for backfilling a streaming job from stored tables."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.streaming.core import StreamingJob


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive, similarly sized ranges of ``arrival_col``."""
    quantiles = [i / num_batches for i in range(num_batches)]
    bounds = (
        df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    predicates = [
        F.lit(True),
        *(F.col(arrival_col) >= bound for bound in bounds[1:]),
        F.lit(False),
    ]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(predicates)
    ]


def replay(job: StreamingJob, *tables: DataFrame, batches: int = 3) -> DataFrame:
    """Replay one table per feed through ``job`` in batches and return its final output.

    After each batch is written, the job runs until it has processed all available data. The file
    source orders files only by modification time, so this wait is what guarantees arrival order.
    """
    spark = tables[0].sparkSession
    landing_path = f"{job.folder}/landing"
    batches_by_feed = [
        split_by_arrival(df.select(*feed.schema.names), feed.arrival, batches)
        for df, feed in zip(tables, job.feeds, strict=True)
    ]
    for batch_dfs in zip(*batches_by_feed, strict=True):
        for df, feed in zip(batch_dfs, job.feeds, strict=True):
            df.write.mode("append").parquet(f"{landing_path}/{feed.name}")
        job.start(
            *(feed.stream(spark, landing_path) for feed in job.feeds)
        ).awaitTermination()
    return job.read()
