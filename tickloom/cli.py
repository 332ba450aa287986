"""Command-line interface: ``python -m tickloom <job> --input <folder> --output <folder>``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.analytics.capacity import CAPITAL_LEVELS, MAX_PARTICIPATION_RATE
from tickloom.config import StrategyConfig
from tickloom.errors import InvalidConfig, TickloomError
from tickloom.models import text_classifier
from tickloom.models.factors import N_FACTORS
from tickloom.models.lexicon import build_lexicon_classifier
from tickloom.operators.cleaning import clean_news
from tickloom.operators.sentiment import Classifier
from tickloom.plans import ingest, stages
from tickloom.plans.archive import archive_news
from tickloom.plans.catch_up import IncrementalRun
from tickloom.plans.incremental import FeatureTables
from tickloom.plans.runs import Run
from tickloom.queries.catalog import QUERIES
from tickloom.runtime import build_session, cached
from tickloom.sources import workspace as datasets
from tickloom.sources.compaction import MAX_FILE_ROWS, compact_files
from tickloom.sources.inputs import Inputs
from tickloom.sources.workspace import PARQUET, Dataset, OutputWorkspace
from tickloom.streaming.accounts import LedgerStream, LiveTargetStream
from tickloom.streaming.alerts import RegimeAlertStream
from tickloom.streaming.core import StreamingJob
from tickloom.streaming.feeds import (
    CleanBarStream,
    DailySentimentStream,
    NewsPageStream,
)

STREAMS = ("clean-bars", "news-pages", "sentiment", "targets", "alerts", "ledger")


@dataclass(frozen=True)
class Jobs:
    """Each public method is a job; the first line of its docstring is its help text."""

    workspace: OutputWorkspace
    config: StrategyConfig
    options: argparse.Namespace

    def ingest(self) -> None:
        """Turn the scoped tickers' JSON downloads into raw and clean datasets."""
        scopes = self._scopes(required=True)
        ingest.ingest_and_clean(
            scopes, self._inputs(), self.workspace, self.options.strict
        )

    def sort_feeds(self) -> None:
        """Copy the raw bars and news to <output>/feeds by ticker, so scoped runs read less."""
        ingest.sort_feeds(self._inputs(), f"{self.workspace.root}/feeds")

    def clean(self) -> None:
        """Clean the raw bar and news tables, or their part in the scopes."""
        inputs, scopes = self._inputs(), self._scopes()
        ingest.store_clean_bars(self.workspace, inputs.raw_bars(), scopes)
        ingest.store_clean_news(self.workspace, inputs.raw_news(), scopes)
        if scopes is not None:
            ingest.report_scopes(self.workspace, scopes)

    def quarantine(self) -> None:
        """Store the raw bars that cleaning drops, with the reasons."""
        ingest.quarantine_bars(self.workspace, self._inputs().raw_bars())

    def adjust_splits(self) -> None:
        """Find stock splits in the clean bars, and store the bars restated for them."""
        stages.adjust_splits(self.workspace)

    def panel(self) -> None:
        """Build returns, volatility and liquidity from the clean, or the --adjusted, bars."""
        source = (
            datasets.ADJUSTED_BARS if self.options.adjusted else datasets.CLEAN_BARS
        )
        stages.build_panel(self.workspace, self.config, source)

    def risk_model(self) -> None:
        """Fit --factors common risk factors to the panel."""
        stages.build_risk_model(self.workspace, self.options.factors)

    def features(self) -> None:
        """Score the clean news and merge its daily sentiment with the panel."""
        stages.build_feature_store(
            self.workspace, self._classifier(), self.options.batch_size
        )

    def import_sentiment(self) -> None:
        """Merge the panel with <input>/<ticker>_sentiment_daily.csv files instead."""
        ingest.import_sentiment_files(self.workspace, self._inputs().folder)
        stages.merge_features(self.workspace, datasets.IMPORTED_SENTIMENT)

    def train_classifier(self) -> None:
        """Learn a classifier from the labelled news, as a new version in <output>/classifier."""
        inputs = self._inputs()
        news = clean_news(inputs.raw_news())
        examples = text_classifier.labelled_articles(news, inputs.news_labels())
        with cached(examples.dropna(subset="true_score")) as labelled:
            model = text_classifier.fit_text_classifier(labelled)
        text_classifier.save_version(
            inputs.spark, model, f"{self.workspace.root}/classifier"
        )

    def signals(self) -> None:
        """Add the signals, the regime and their blend to the feature store."""
        stages.build_signals(self.workspace, self.config)

    def export(self) -> None:
        """Export the signals as sorted CSV files."""
        stages.export_alpha_report(self.workspace)

    def targets(self) -> None:
        """Size positions and price their execution."""
        stages.build_targets(self.workspace, self.config)

    def backtest(self) -> None:
        """Book and report the stored targets."""
        stages.run_backtest(self.workspace, self.config)

    def backtest_feed(self) -> None:
        """Book and report the input folder's target feed."""
        stages.run_backtest(self.workspace, self.config, self._inputs())

    def shared_capital(self) -> None:
        """Book the ledger of 'backtest' as one portfolio with a single capital."""
        stages.store_portfolio(
            self.workspace, self.workspace.read(datasets.LEDGER), self.config
        )

    def capacity(self) -> None:
        """Book the targets at several --capitals, trading at most a --volume-share each day."""
        options = self.options
        stages.measure_capacity(
            self.workspace, options.capitals, options.volume_share, self.config
        )

    def run(self) -> None:
        """Run every job from 'clean' to 'backtest', on all tickers or on the scopes."""
        scopes = self._scopes()
        if scopes is None:
            self._run().from_feeds(self._inputs(), self.options.resume)
        else:
            self._run().in_scopes(scopes, self._inputs(), self.options.resume)

    def run_downloads(self) -> None:
        """Run every job from 'ingest' to 'backtest'."""
        self._run().from_downloads(
            self._scopes(required=True), self._inputs(), self.options.resume
        )

    def refresh(self) -> None:
        """Merge the raw bars and news into a stored feature store, as --load-no."""
        inputs = self._inputs()
        tables = self._feature_tables()
        tables.refresh(self._required("load_no"), inputs.raw_bars(), inputs.raw_news())

    def begin(self) -> None:
        """Store a run over the raw bars and news for 'catch-up' to continue, as --load-no."""
        inputs = self._inputs()
        self._stored_run().begin(
            self._required("load_no"), inputs.raw_bars(), inputs.raw_news()
        )

    def catch_up(self) -> None:
        """Fold the JSON downloads into the run that 'begin' stored, as --load-no."""
        inputs = self._inputs()
        load_no = self._required("load_no")
        self._stored_run().catch_up(
            load_no, inputs.bar_responses(), inputs.news_pages()
        )

    def stream(self) -> None:
        """Run the --stream job over the Parquet files that land in <input>/<table>/."""
        job = self._streaming_job(self._required("stream"))
        spark = self.workspace.spark
        landing_dir = self._required("input")
        streams = [
            feed.stream(spark, landing_dir, self.options.batch_bytes)
            for feed in job.feeds
        ]
        job.start(*streams, every=self.options.every).awaitTermination()

    def archive_news(self) -> None:
        """Append the raw news to <output>/archive, by month of publication."""
        archive_news(self._inputs().raw_news(), f"{self.workspace.root}/archive")

    def compact_files(self) -> None:
        """Merge the small files of the Parquet dataset --input, in place, and report on them."""
        spark = self.workspace.spark
        max_file_rows = self.options.max_file_rows
        report = compact_files(spark, self._required("input"), max_file_rows)
        self.workspace.write(
            Dataset("reports/compaction", PARQUET, "compact-files"), report
        )

    def compact_loads(self) -> None:
        """Merge the loads of the tables that 'refresh', 'catch-up' and 'stream' keep."""
        no_classifier_jobs = replace(
            self, options=argparse.Namespace(classifier="none")
        )
        streams = map(no_classifier_jobs._streaming_job, STREAMS)
        for job in (
            no_classifier_jobs._feature_tables(),
            no_classifier_jobs._stored_run(),
            *streams,
        ):
            for table in job.tables:
                table.compact()

    def query(self) -> None:
        """Store the result of a ready-made --query as Parquet."""
        name = self._required("query")
        result = QUERIES[name](self.workspace.spark, self._required("input"))
        self.workspace.write(Dataset(f"queries/{name}", PARQUET, "query"), result)

    def _required(self, option: str):
        value = getattr(self.options, option)
        if value is None:
            raise InvalidConfig(
                f"the '{self.options.job}' job needs {_to_cli_flag(option)}"
            )
        return value

    def _inputs(self) -> Inputs:
        return Inputs(self.workspace.spark, self._required("input"))

    def _scopes(self, required: bool = False) -> DataFrame | None:
        options = self.options
        if options.tickers:
            date_range = options.start or date.min, options.end or date.max
            rows = [(ticker, *date_range, None) for ticker in set(options.tickers)]
            return self.workspace.spark.createDataFrame(rows, schemas.RUN_SCOPES)
        if options.start or options.end:
            raise InvalidConfig("--start and --end need --tickers")
        return self._inputs().run_scopes() if required or options.scoped else None

    def _run(self) -> Run:
        batch_size = self.options.batch_size
        return Run(
            self.workspace, self._classifier(), self.config, batch_size=batch_size
        )

    def _feature_tables(self) -> FeatureTables:
        path = f"{self.workspace.root}/incremental"
        return FeatureTables(
            self.workspace.spark, path, self._classifier(), self.config
        )

    def _stored_run(self) -> IncrementalRun:
        path = f"{self.workspace.root}/stored_run"
        return IncrementalRun(
            self.workspace.spark, path, self._classifier(), self.config
        )

    def _streaming_job(self, name: str) -> StreamingJob:
        spark = self.workspace.spark
        folder = f"{self.workspace.root}/streams/{name}"
        match name:
            case "clean-bars":
                return CleanBarStream(spark, folder)
            case "news-pages":
                return NewsPageStream(spark, folder)
            case "sentiment":
                return DailySentimentStream(spark, folder, self._classifier())
            case "targets":
                return LiveTargetStream(spark, folder, self._classifier(), self.config)
            case "alerts":
                return RegimeAlertStream(spark, folder, self.config)
            case "ledger":
                return LedgerStream(spark, folder, self.config)
        raise InvalidConfig(f"unknown stream {name!r}")

    def _classifier(self) -> Classifier | None:
        match self.options.classifier.split(":", 1):
            case ["none"]:
                return None
            case ["lexicon"]:
                return build_lexicon_classifier(self._inputs().sentiment_terms())
            case ["learned", path]:
                return text_classifier.load_latest(self.workspace.spark, path)
        raise InvalidConfig(f"unknown classifier {self.options.classifier!r}")


JOBS = {
    name.replace("_", "-"): job
    for name, job in vars(Jobs).items()
    if not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        parameters = {
            field.name: getattr(options, field.name) for field in fields(StrategyConfig)
        }
        config = StrategyConfig(**parameters)
        JOBS[options.job](
            Jobs(OutputWorkspace(build_session(), options.output), config, options)
        )
    except TickloomError as error:
        print(f"tickloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom",
        epilog="jobs:\n"
        + "\n".join(f"  {name:18}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--input", help="the folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="the folder for all datasets of the run"
    )
    parser.add_argument(
        "--classifier",
        default="lexicon",
        help="lexicon (the default), none or learned:<folder>",
    )
    parser.add_argument(
        "--batch-size", type=int, help="texts per call of the classifier"
    )
    scope_group = parser.add_argument_group("scope")
    scope_group.add_argument(
        "--scoped", action="store_true", help="run the input's table run_scopes"
    )
    scope_group.add_argument("--tickers", nargs="+", help="run only these tickers")
    scope_group.add_argument(
        "--start", type=date.fromisoformat, help="their first date"
    )
    scope_group.add_argument("--end", type=date.fromisoformat, help="their last date")
    job_group = parser.add_argument_group("options of single jobs")
    job_group.add_argument(
        "--resume", action="store_true", help="keep a run's finished stages"
    )
    job_group.add_argument(
        "--strict", action="store_true", help="fail on a download without bars"
    )
    job_group.add_argument(
        "--adjusted", action="store_true", help="use split-adjusted bars"
    )
    job_group.add_argument("--factors", type=int, default=N_FACTORS)
    job_group.add_argument("--capitals", type=int, nargs="+", default=CAPITAL_LEVELS)
    job_group.add_argument("--volume-share", type=float, default=MAX_PARTICIPATION_RATE)
    job_group.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
    job_group.add_argument(
        "--load-no", type=int, help="higher than that of every earlier load"
    )
    job_group.add_argument("--stream", help=", ".join(STREAMS))
    job_group.add_argument(
        "--every", help="keep a stream running, with a batch this often"
    )
    job_group.add_argument(
        "--batch-bytes", type=int, help="the most that a stream reads per batch"
    )
    job_group.add_argument(
        "--query", choices=QUERIES, metavar="NAME", help="see tickloom.queries"
    )
    strategy_group = parser.add_argument_group("strategy parameters")
    for field in fields(StrategyConfig):
        default = field.default
        type_kwargs = {"type": field.type}
        if isinstance(default, tuple):
            type_kwargs = {"type": float, "nargs": len(default), "metavar": "WEIGHT"}
        strategy_group.add_argument(
            _to_cli_flag(field.name),
            **type_kwargs,
            default=default,
            help="default: %(default)s",
        )
    return parser


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")
