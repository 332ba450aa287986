"""Shared feed definitions and utilities for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.copies import first_value_aggregates
from tickloom.runtime import cached, checkpointed, state_on_disk
from tickloom.sources.loads import AppendTable

_OCCURRENCE_COUNT_COL = "_copies"


@dataclass(frozen=True)
class Feed:
    """A streaming source, defined by its name, schema and arrival-order column."""

    name: str
    schema: StructType
    arrival: str = "ingest_seq"

    def stream(
        self, spark: SparkSession, landing_path: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the Parquet files in ``<landing_path>/<name>`` as a stream.

        If ``batch_bytes`` is set, each micro-batch is limited to that size, or to a single file if
        the file is larger. Files are processed by modification time, so they must then be written
        in arrival order.
        """
        options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(f"{landing_path}/{self.name}")


RAW_BARS = Feed("raw_bars", schemas.RAW_BARS)
RAW_NEWS = Feed("raw_news", schemas.RAW_NEWS)
NEWS_PAGES = Feed("news_pages", schemas.NEWS_PAGES, arrival="response_id")
TARGET_FEED = Feed("target_feed", schemas.TARGET_FEED)


class StreamingJob(Protocol):
    """A streaming job with a dedicated ``folder``, whose ``start`` takes one stream per feed."""

    feeds: Sequence[Feed]
    folder: str
    tables: Sequence[AppendTable]
    start: Callable[..., StreamingQuery]
    read: Callable[[], DataFrame]


def create_stream_writer(
    stream_df: DataFrame, base_path: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{base_path}/checkpoint"
    )
    return writer.trigger(**trigger)


def start_incremental_loads(
    stream_df: DataFrame,
    base_path: str,
    apply_load: Callable[[int, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_load`` as a numbered load.

    After a restart, Spark retries an unfinished batch with the same ID, and the tables skip loads
    that are already committed. Together, these provide exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            apply_load(batch_id, batch_df)

    return _start_foreach_batch(stream_df, base_path, process_batch, interval)


def start_deduplicated_loads(
    stream_df: DataFrame,
    keys: Sequence[str],
    base_path: str,
    apply_load: Callable[[int, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Like ``start_incremental_loads``, but deduplicate by ``keys`` within and across batches.

    Spark's state store counts the occurrences of each key, so a batch only looks up its own keys.
    A key is new if all its occurrences are in the current batch. Unlike ``dropDuplicates``, this
    keeps the earliest row and pre-aggregates duplicates before the shuffle, regardless of skew.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_count = F.sum(F.coalesce(_OCCURRENCE_COUNT_COL, F.lit(-1))).alias(
            "_earlier"
        )
        agg_exprs = first_value_aggregates(
            stream_df, keys, among=F.col(_OCCURRENCE_COUNT_COL).isNull()
        )
        new_df = (
            batch_df.groupBy(*keys)
            .agg(prior_count, *agg_exprs)
            .filter(F.col("_earlier") == 0)
        )
        # Materialise even if the load is already stored: state only commits on evaluation.
        apply_load(batch_id, checkpointed(new_df.select(*stream_df.columns)))

    key_counts = stream_df.groupBy(*keys).agg(F.count("*").alias(_OCCURRENCE_COUNT_COL))
    combined_df = stream_df.unionByName(key_counts, allowMissingColumns=True)
    with state_on_disk(stream_df.sparkSession):
        return _start_foreach_batch(combined_df, base_path, process_batch, interval)


def _start_foreach_batch(
    stream_df: DataFrame,
    base_path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    return (
        create_stream_writer(stream_df, base_path, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
