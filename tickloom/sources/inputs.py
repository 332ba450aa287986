"""Readers for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tickloom import schemas
from tickloom.errors import MissingInput
from tickloom.operators.copies import get_ingest_order_columns
from tickloom.sources.files import exists
from tickloom.sources.formats import csv_scan, parquet_scan, with_file_position
from tickloom.sources.responses import read_response_files


@dataclass(frozen=True)
class Inputs:
    """An input directory that stores each table as ``<name>.parquet`` or ``<name>.csv``.

    Either may be a single file or a directory. Downloads may also be stored as JSON files in a
    ``<name>`` directory, using the layout described in ``read_response_files``.
    """

    spark: SparkSession
    folder: str

    def raw_bars(self) -> DataFrame:
        """Read the raw daily bars."""
        return self._feed("raw_bars", schemas.RAW_BARS)

    def raw_news(self) -> DataFrame:
        """Read the raw news articles."""
        return self._feed("raw_news", schemas.RAW_NEWS)

    def bar_responses(self) -> DataFrame:
        """Read the downloaded price responses."""
        return self._downloads("bar_responses", schemas.BAR_RESPONSES)

    def news_pages(self) -> DataFrame:
        """Read the downloaded news pages."""
        return self._downloads("news_pages", schemas.NEWS_PAGES)

    def target_feed(self) -> DataFrame:
        """Read the daily targets supplied by external models for backtesting."""
        return self._table("target_feed", schemas.TARGET_FEED, may_differ=True)

    def news_labels(self) -> DataFrame:
        """Read the human-annotated sentiment labels for articles."""
        return self._table("news_labels", schemas.NEWS_LABELS)

    def run_scopes(self) -> DataFrame:
        """Read the tickers to process and their date ranges."""
        return self._table("run_scopes", schemas.RUN_SCOPES)

    def strategy_configs(self) -> DataFrame:
        """Read the strategy parameter sets to compare."""
        return self._table("strategy_configs", schemas.STRATEGY_CONFIGS)

    def sentiment_terms(self) -> DataFrame:
        """Read the sentiment lexicon terms and their weights."""
        return self._table("sentiment_terms", schemas.SENTIMENT_TERMS)

    def _table(
        self, name: str, schema: StructType, may_differ: bool = False
    ) -> DataFrame:
        """Read a Parquet or CSV table. Set ``may_differ`` if jobs inspect its actual columns."""
        path = f"{self.folder}/{name}"
        if exists(self.spark, f"{path}.parquet"):
            return parquet_scan(
                self.spark, f"{path}.parquet", None if may_differ else schema
            )
        if exists(self.spark, f"{path}.csv"):
            has_text = any(
                f.dataType == StringType() and f != schemas.TICKER for f in schema
            )
            return csv_scan(self.spark, f"{path}.csv", schema, multi_line=has_text)
        raise MissingInput(f"{self.folder} has neither {name}.parquet nor {name}.csv")

    def _feed(self, name: str, schema: StructType) -> DataFrame:
        schema_with_lineage = StructType(
            [*schema, schemas.RESPONSE_ID, schemas.ELEMENT_NO]
        )
        df = self._table(name, schema_with_lineage, may_differ=True)
        return df if get_ingest_order_columns(df) else with_file_position(df)

    def _downloads(self, name: str, schema: StructType) -> DataFrame:
        if exists(self.spark, f"{self.folder}/{name}"):
            return read_response_files(self.spark, f"{self.folder}/{name}", schema)
        return self._table(name, schema)
