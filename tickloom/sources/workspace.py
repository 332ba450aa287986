"""A run's output directory and the datasets its jobs write there.

Jobs exchange data as Parquet, which supports column pruning and parallel reads. Tables with one row
per ticker and day are bucketed by ticker, so all jobs reuse a single shuffle. CSV and JSON datasets
are for users and external tools. CSV is gzipped, except for the spreadsheet export.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.errors import MissingInput
from tickloom.operators.series import SEGMENT, has_split_series
from tickloom.runtime import new_scratch_path
from tickloom.sources import buckets, formats
from tickloom.sources.files import is_complete, list_names, touch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Format:
    """The writer and schema-aware reader for a storage format."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str, StructType], DataFrame]


CSV = Format(formats.gzip_csv_sink, formats.csv_scan_exact)
PLAIN_CSV = Format(formats.csv_sink, formats.csv_scan_exact)
PARQUET = Format(formats.parquet_sink, formats.parquet_scan)
BUCKETED_BY_TICKER = Format(buckets.bucketed_sink, buckets.bucketed_scan)
JSON = Format(formats.json_sink, formats.json_scan)
ROUNDED_JSON = Format(formats.metrics_json_sink, formats.json_scan)


@dataclass(frozen=True)
class Dataset:
    """A workspace dataset's relative path, format, producing job and, for text formats, schema."""

    folder: str
    format: Format
    made_by: str
    schema: StructType | None = None


RUN_CONFIG = Dataset("run/config", JSON, "run", schemas.STRATEGY_CONFIG)
SPECS = Dataset("run/specs", JSON, "ingest", schemas.SPECS)
RAW_BARS = Dataset("raw/bars", CSV, "ingest", schemas.INGESTED_BARS)
RAW_NEWS = Dataset("raw/news", CSV, "ingest", schemas.RAW_NEWS)
CLEAN_BARS = Dataset("clean/bars", BUCKETED_BY_TICKER, "clean")
CLEAN_BARS_CSV = Dataset("clean/bars_csv", CSV, "clean", schemas.BARS)
ADJUSTED_BARS = Dataset("clean/adjusted_bars", BUCKETED_BY_TICKER, "adjust-splits")
CLEAN_NEWS = Dataset("clean/news", PARQUET, "clean")
CLEAN_NEWS_CSV = Dataset("clean/news_csv", CSV, "clean", schemas.CLEAN_NEWS)
PANEL = Dataset("features/panel", BUCKETED_BY_TICKER, "panel")
PANEL_CSV = Dataset("features/panel_csv", CSV, "panel", schemas.PANEL)
SCORED_NEWS = Dataset("sentiment/scored", PARQUET, "features")
SCORED_NEWS_CSV = Dataset("sentiment/scored_csv", CSV, "features", schemas.SCORED_NEWS)
DAILY_SENTIMENT = Dataset("sentiment/daily", BUCKETED_BY_TICKER, "features")
DAILY_SENTIMENT_CSV = Dataset(
    "sentiment/daily_csv", CSV, "features", schemas.DAILY_SENTIMENT
)
IMPORTED_SENTIMENT = Dataset(
    "sentiment/imported", BUCKETED_BY_TICKER, "import-sentiment"
)
FEATURES = Dataset("features/store", BUCKETED_BY_TICKER, "features")
FEATURES_CSV = Dataset("features/store_csv", CSV, "features", schemas.FEATURES)
SIGNALS = Dataset("features/signals", BUCKETED_BY_TICKER, "signals")
TARGETS = Dataset("portfolio/targets", BUCKETED_BY_TICKER, "targets")
LEDGER = Dataset("backtest/ledger", BUCKETED_BY_TICKER, "backtest")
LEDGER_CSV = Dataset("backtest/ledger_csv", CSV, "backtest", schemas.LEDGER)
METRICS = Dataset("backtest/metrics", PARQUET, "backtest")
METRICS_JSON = Dataset("backtest/metrics_json", ROUNDED_JSON, "backtest")
PORTFOLIO_WEIGHTS = Dataset("shared_capital/weights", PARQUET, "shared-capital")
PORTFOLIO_LEDGER = Dataset("shared_capital/ledger", PARQUET, "shared-capital")
PORTFOLIO_METRICS = Dataset("shared_capital/metrics", ROUNDED_JSON, "shared-capital")
DAILY_FILLS = Dataset("capacity/fills", BUCKETED_BY_TICKER, "capacity")
CAPACITY = Dataset("capacity/report", PARQUET, "capacity")
RISK_FACTORS = Dataset("risk_model/factors", PARQUET, "risk-model")
RISK_LOADINGS = Dataset("risk_model/loadings", PARQUET, "risk-model")
STOCK_SPLITS = Dataset("reports/stock_splits", PARQUET, "adjust-splits")
ALPHA_REPORT = Dataset("reports/alphas", PLAIN_CSV, "export", schemas.ALPHA_REPORT)
TEARSHEET = Dataset("reports/tearsheet", PARQUET, "backtest")
SUMMARY = Dataset("reports/summary", PARQUET, "backtest")
INGEST_STATUS = Dataset("reports/ingest_status", PARQUET, "ingest")
SCOPE_STATUS = Dataset("reports/scope_status", PARQUET, "clean")
FAILED_DOWNLOADS = Dataset("problems/failed_downloads", PARQUET, "ingest")
UNREADABLE_PAGES = Dataset("problems/unreadable_pages", PARQUET, "ingest")
QUARANTINED_BARS = Dataset("problems/quarantined_bars", PARQUET, "quarantine")
REJECTED_TICKERS = Dataset("problems/rejected_tickers", PARQUET, "backtest")


@dataclass(frozen=True)
class OutputWorkspace:
    """An output directory on any file system accessible to all executors.

    Each dataset is tagged with the latest run ID at write time. Datasets from earlier runs are
    stale and treated as missing, regardless of file modification times.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, dataset: Dataset) -> str:
        """Return the storage path of ``dataset``."""
        return f"{self.root}/{dataset.folder}"

    def begin_run(self, config: DataFrame) -> None:
        """Write the run configuration with a new run ID, invalidating all other datasets."""
        RUN_CONFIG.format.write(config, self.path(RUN_CONFIG))
        touch(
            self.spark,
            f"{self.path(RUN_CONFIG)}/{formats.RUN_MARKER}{uuid.uuid4().hex}",
        )

    def has(self, dataset: Dataset) -> bool:
        """Return whether ``dataset`` has been fully written since the latest run began."""
        complete = is_complete(self.spark, self.path(dataset))
        return complete and self._run_markers(dataset) == self._run_markers(RUN_CONFIG)

    def write(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite ``dataset`` and read it back, so that downstream steps do not recompute it.

        Bucketing is skipped if any ticker's series was split because it was too large for one task.
        """
        output_format = (
            PARQUET
            if dataset.format is BUCKETED_BY_TICKER and has_split_series(df)
            else dataset.format
        )
        df = df.drop(SEGMENT)
        output_format.write(df, self.path(dataset))
        for marker in self._run_markers(RUN_CONFIG):
            touch(self.spark, f"{self.path(dataset)}/{marker}")
        logger.info("Wrote %s", self.path(dataset))
        declared_fields = {field.name: field for field in dataset.schema or []}
        read_schema = StructType(
            [declared_fields.get(field.name, field) for field in df.schema]
        )
        return dataset.format.read(self.spark, self.path(dataset), read_schema)

    def require(self, dataset: Dataset) -> str:
        """Return the dataset's path, or raise ``MissingInput`` if absent, incomplete or stale."""
        path = self.path(dataset)
        if not self.has(dataset):
            raise MissingInput(
                f"{path} is missing; run the '{dataset.made_by}' job first"
            )
        return path

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the output of an upstream job."""
        read_fn = (
            formats.csv_scan
            if dataset.format in (CSV, PLAIN_CSV)
            else dataset.format.read
        )
        return read_fn(self.spark, self.require(dataset), dataset.schema)

    def _run_markers(self, dataset: Dataset) -> list[str]:
        names = list_names(self.spark, self.path(dataset))
        return [name for name in names if name.startswith(formats.RUN_MARKER)]
