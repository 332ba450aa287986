"""Streaming jobs that incrementally update target weights and account ledgers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tickloom import schemas
from tickloom.analytics.trading import latest_rows
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.operators.cleaning import filter_valid_bars
from tickloom.operators.features import merge_sentiment, returns_panel
from tickloom.operators.portfolio import compute_portfolio_targets
from tickloom.operators.sentiment import Classifier
from tickloom.operators.series import Series, running_max
from tickloom.operators.signals import alpha_signals
from tickloom.operators.validation import has_finite_values
from tickloom.plans.controls import (
    KillSwitch,
    environment_switch,
    log_problems,
    stop_if,
)
from tickloom.plans.incremental import IncrementalLedger, DailySentimentTable
from tickloom.plans.lookback import get_start_dates, make_start_date_filter
from tickloom.runtime import cached, checkpointed
from tickloom.schemas import DAY_KEY
from tickloom.sources.loads import LOAD_NO, AppendTable, UpsertTable, make_key_filter
from tickloom.streaming.core import (
    RAW_BARS,
    RAW_NEWS,
    TARGET_FEED,
    start_deduplicated_loads,
    start_incremental_loads,
)
from tickloom.streaming.feeds import ARTICLE_KEY, SentimentScorer


class LiveTargetStream:
    """Maintains each ticker's latest signal and target weight from the bar and news streams.

    The latest row depends on a fixed-size window of recent bars, and a late bar can only evict
    older bars from it. Only that window is stored, and each micro-batch recomputes it for the
    affected tickers.
    """

    feeds = (RAW_BARS, RAW_NEWS)

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        classifier: Classifier | None,
        config: StrategyConfig = DEFAULTS,
        kill_switch: KillSwitch = environment_switch,
    ) -> None:
        self.folder = base_path
        self.scoring = SentimentScorer(classifier)
        self.config = config
        self.kill_switch = kill_switch
        self.recent_bars = UpsertTable(
            spark, f"{base_path}/recent_bars", schemas.BARS, ["ticker"]
        )
        self.daily = DailySentimentTable(spark, f"{base_path}/daily")
        self.targets = UpsertTable(
            spark, f"{base_path}/targets", schemas.LIVE_TARGETS, ["ticker"]
        )
        self.tables = self.recent_bars, self.daily.table, self.targets

    def start(
        self, raw_bars: DataFrame, raw_news: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint, checking the kill switch before each micro-batch."""
        stop_if(self.kill_switch, "live targets")
        bars = raw_bars.withColumns(
            {"feed": F.lit(RAW_BARS.name), "bar_date": F.col("date")}
        )
        news = self.scoring.before(raw_news).withColumn("feed", F.lit(RAW_NEWS.name))
        combined_df = bars.unionByName(news, allowMissingColumns=True).drop("loaded_at")
        dedup_keys = ["feed", "bar_date", *ARTICLE_KEY]
        return start_deduplicated_loads(
            combined_df, dedup_keys, self.folder, self._apply, every
        )

    def read(self) -> DataFrame:
        """Return the latest target row for each ticker with at least two valid bars."""
        return self.targets.read().drop(LOAD_NO)

    def _apply(self, load_no: int, batch_df: DataFrame) -> None:
        stop_if(self.kill_switch, "live targets")
        bars, news = (
            batch_df.filter(F.col("feed") == feed.name) for feed in self.feeds
        )
        new_bars = filter_valid_bars(bars)
        new_scores = self.scoring.after(news)
        affected_tickers = (
            new_bars.select("ticker").union(new_scores.select("ticker")).distinct()
        )
        self.recent_bars.commit(
            load_no, lambda: self._recent(load_no, affected_tickers, new_bars)
        )
        self.daily.update(load_no, new_scores)
        self.targets.commit(load_no, lambda: self._latest_targets(load_no))

    def _recent(
        self, load_no: int, tickers: DataFrame, new_bars: DataFrame
    ) -> DataFrame:
        tickers = checkpointed(tickers)
        stored = self.recent_bars.read(
            before=load_no, only=make_key_filter(tickers)
        ).drop(LOAD_NO)
        existing_bars = stored.join(tickers, "ticker", "left_semi")
        bars = existing_bars.unionByName(new_bars.select(*schemas.BARS.names))
        row_num = F.row_number().over(
            Window.partitionBy("ticker").orderBy(F.desc("date"))
        )
        return bars.withColumn("age", row_num).filter(
            F.col("age") <= self.config.bars_per_decision
        )

    def _latest_targets(self, load_no: int) -> DataFrame:
        bars = self.recent_bars.changes(load_no)
        sentiment = self.daily.read(only=make_start_date_filter(get_start_dates(bars)))
        features = returns_panel(
            merge_sentiment(bars, sentiment, spread_out=True), self.config
        )
        return latest_rows(
            compute_portfolio_targets(alpha_signals(features, self.config), self.config)
        )


class LedgerStream:
    """Posts incoming target rows to the ledger.

    Rows are validated individually and never updated once posted.
    """

    feeds = (TARGET_FEED,)

    def __init__(
        self, spark: SparkSession, base_path: str, config: StrategyConfig = DEFAULTS
    ) -> None:
        rejected_schema = StructType(
            [*schemas.TARGET_FEED, StructField("reason", StringType())]
        )
        self.folder = base_path
        self.book = IncrementalLedger(spark, base_path, config)
        self.refused = AppendTable(spark, f"{base_path}/refused", rejected_schema)
        self.tables = *self.book.tables, self.refused

    def start(self, targets: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume from its checkpoint with each account's capital and weight."""
        return start_incremental_loads(targets, self.folder, self._apply, every)

    def read(self) -> DataFrame:
        """Return the current ledger."""
        return self.book.ledger.read().select(*DAY_KEY, *schemas.LEDGER_VALUES)

    def _apply(self, load_no: int, targets: DataFrame) -> None:
        with cached(self._with_reason(load_no, targets)) as checked_df:
            self.refused.commit(
                load_no, lambda: checked_df.filter(F.col("reason").isNotNull())
            )
            self.book.book(
                load_no, checked_df.filter(F.col("reason").isNull()).drop("reason")
            )
        log_problems(self.refused.changes(load_no), "Refused target rows")

    def _with_reason(self, load_no: int, targets: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` column, which is null for accepted rows."""
        invalid_reason = (
            F.when(F.col("date").isNull(), "null_date")
            .when(~has_finite_values(), "missing_number")
            .when(F.col("close") <= 0, "bad_close")
            .when(F.col("exec_cost_bps") < 0, "negative_cost")
        )
        # The maximum date among preceding valid rows always belongs to a posted row.
        series = Series(("ticker",), ("ingest_seq",))
        max_valid_date = running_max(
            F.when(invalid_reason.isNull(), F.col("date"))
        ).before()
        df = series.accumulate(series.split(targets), booked_here=max_valid_date)
        state = self.book.state.read(before=load_no)
        df = series.attach(
            df, state.select("ticker", F.col("date").alias("booked")), "left"
        )
        stale_reason = F.when(
            F.col("date") <= F.greatest("booked_here", "booked"), "already_booked"
        )
        return df.select(
            *targets.columns, F.coalesce(invalid_reason, stale_reason).alias("reason")
        )
