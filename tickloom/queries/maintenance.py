"""Queries that build a stored table and then update it incrementally with a second load."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators.cleaning import clean_market
from tickloom.plans import incremental
from tickloom.plans.archive import MONTH, archive_news
from tickloom.queries.common import (
    clean_bars,
    load_feed_targets,
    load_lexicon_classifier,
)
from tickloom.runtime import broadcast_if_small, checkpointed, new_scratch_path
from tickloom.schemas import DAY_KEY
from tickloom.sources.compaction import compact_files
from tickloom.sources.formats import parquet_scan
from tickloom.sources.inputs import Inputs
from tickloom.sources.loads import LOAD_NO
from tickloom.sources.responses import flatten_bars, parse_bar_responses

FIRST_LOAD, SECOND_LOAD = 1, 2

MID_2023 = datetime(2023, 7, 1, tzinfo=UTC)
DECEMBER_2023 = datetime(2023, 12, 1, tzinfo=UTC)


def scoped_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored panel after rerunning the scoped tickers over their date ranges."""
    bars = checkpointed(clean_bars(spark, data_dir))
    panel = incremental.PanelTable(spark, new_scratch_path(spark))
    panel.rebuild(FIRST_LOAD, bars)
    panel.rerun(SECOND_LOAD, bars, Inputs(spark, data_dir).run_scopes())
    return panel.read().withColumn("rerun", F.col(LOAD_NO) == SECOND_LOAD).drop(LOAD_NO)


def bars_incremental_merge(
    spark: SparkSession, data_dir: str, cut: datetime = MID_2023
) -> DataFrame:
    """Merge the raw bars in two loads split at ``cut`` and return the clean bar table."""
    raw_bars = Inputs(spark, data_dir).raw_bars()
    table = incremental.CleanBarTable(spark, new_scratch_path(spark))
    for load_no, predicate in _split_load_predicates("loaded_at", cut).items():
        table.merge(load_no, raw_bars.filter(predicate))
    return table.read()


def bars_download_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new downloads into the price history and return it with each bar's change type."""
    downloaded_bars = flatten_bars(
        parse_bar_responses(Inputs(spark, data_dir).bar_responses())
    )
    history = incremental.BarHistory(spark, new_scratch_path(spark))
    history.upsert(FIRST_LOAD, clean_bars(spark, data_dir))
    return history.upsert(SECOND_LOAD, clean_market(downloaded_bars))


def sentiment_incremental_update(
    spark: SparkSession, data_dir: str, cut: datetime = MID_2023
) -> DataFrame:
    """Return daily sentiment after two news loads, with article counts as of the first load."""
    inputs = Inputs(spark, data_dir)
    raw_news = inputs.raw_news()
    tables = incremental.SentimentTables(
        spark, new_scratch_path(spark), load_lexicon_classifier(inputs)
    )
    for load_no, predicate in _split_load_predicates("loaded_at", cut).items():
        tables.merge(load_no, raw_news.filter(predicate))
    previous_daily = tables.daily.read(before=SECOND_LOAD)
    previous_daily = previous_daily.select(
        *DAY_KEY, F.col("sent_count").alias("earlier_count")
    )
    return (
        tables.daily.read()
        .join(previous_daily, DAY_KEY, "left")
        .fillna(0, "earlier_count")
    )


def feature_store_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = DECEMBER_2023
) -> DataFrame:
    """Refresh the feature store with data loaded at or after ``cut`` and flag the new rows."""
    inputs = Inputs(spark, data_dir)
    raw_bars = inputs.raw_bars()
    raw_news = inputs.raw_news()
    features = incremental.FeatureTables(
        spark, new_scratch_path(spark), load_lexicon_classifier(inputs)
    )
    for load_no, predicate in _split_load_predicates("loaded_at", cut).items():
        features.refresh(
            load_no, raw_bars.filter(predicate), raw_news.filter(predicate)
        )
    return features.marking_new(SECOND_LOAD)


def ledger_carry_forward(
    spark: SparkSession, data_dir: str, cut: date = date(2023, 7, 1)
) -> DataFrame:
    """Build the ledger for dates before ``cut``, then resume from the saved account state."""
    targets = checkpointed(load_feed_targets(spark, data_dir))
    accounts = incremental.IncrementalLedger(spark, new_scratch_path(spark))
    for load_no, predicate in _split_load_predicates("date", cut).items():
        accounts.book(load_no, targets.filter(predicate))
    return accounts.ledger.read().select(
        "ingest_seq",
        *DAY_KEY,
        *schemas.LEDGER_VALUES,
        "drawdown",
        F.col(LOAD_NO).alias("run_no"),
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted raw news archive with the file count of each row's month partition."""
    raw_news = Inputs(spark, data_dir).raw_news()
    path = f"{new_scratch_path(spark)}/archive"
    template_df = raw_news.select(
        *raw_news.drop("loaded_at").columns, "loaded_at", F.lit("").alias(MONTH)
    )
    if raw_news.isEmpty():
        return template_df.withColumn("month_files", F.lit(0).cast("long"))
    archive_news(raw_news, path)
    file_counts = compact_files(spark, path).select(
        MONTH, F.col("files_after").alias("month_files")
    )
    archived_news = parquet_scan(spark, path, template_df.schema).join(
        broadcast_if_small(file_counts), MONTH
    )
    return archived_news.select(*template_df.columns, "month_files")


def _split_load_predicates(column: str, cut: date) -> dict[int, Column]:
    return {FIRST_LOAD: F.col(column) < cut, SECOND_LOAD: F.col(column) >= cut}
