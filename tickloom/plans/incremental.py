"""Persisted tables that are updated incrementally with each load instead of being rebuilt.

Each step reads only the load's rows and the prior state, and writes only the changed rows. Loads
are therefore idempotent: on a rerun, committed steps are skipped and the remaining steps produce
the same result as they would have on the first attempt. Raw rows must include ``ingest_seq``, which
orders them across loads.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tickloom import schemas
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.errors import MissingInput
from tickloom.functions.accounting import drawdown
from tickloom.operators import cleaning
from tickloom.operators.features import merge_sentiment, returns_panel
from tickloom.operators.ledger import get_account_series, position_ledger
from tickloom.operators.scopes import filter_by_scopes
from tickloom.operators.sentiment import Classifier, score_news
from tickloom.operators.series import running_max
from tickloom.plans.controls import log_problems
from tickloom.plans.lookback import (
    get_start_dates,
    get_latest_rows,
    make_start_date_filter,
    read_lookback_rows,
    read_rows_from_start,
)
from tickloom.runtime import checkpointed
from tickloom.schemas import BAR_VALUES, DAY_KEY
from tickloom.sources.loads import (
    LOAD_NO,
    NO_LOAD,
    AppendTable,
    KeyFilter,
    UpsertTable,
    make_key_filter,
)


def _join_stored_rows(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the stored row for each key as a ``stored`` struct, which is null for new keys."""
    join_condition = [F.col(key).eqNullSafe(F.col("stored")[key]) for key in keys]
    return df.join(stored.select(F.struct("*").alias("stored")), join_condition, "left")


def _filter_new_or_earlier(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows that have a new key or a lower ``ingest_seq`` than the stored row."""
    is_new_or_earlier = F.col("stored").isNull() | (
        F.col("ingest_seq") < F.col("stored.ingest_seq")
    )
    return _join_stored_rows(incoming, stored, keys).filter(is_new_or_earlier)


def require_previous_load_complete(
    first_table: AppendTable, last_table: AppendTable, load_no: int
) -> None:
    """Raise ``MissingInput`` if the previous load committed its first table but not its last."""
    last_started_load = first_table.latest_load(before=load_no)
    if last_started_load != last_table.latest_load(before=load_no):
        raise MissingInput(
            f"load {last_started_load} stopped midway; run it again before load {load_no}"
        )


class CleanBarTable:
    """Incrementally cleaned bars, equivalent to ``clean_market`` over all raw bars loaded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*schemas.BARS, schemas.INGEST_SEQ])
        self.table = UpsertTable(spark, path, schema, DAY_KEY)

    def merge(self, load_no: int, raw_bars: DataFrame) -> None:
        """Merge a load of raw bars.

        The first record per key is stored even if invalid, so later valid duplicates are dropped.
        """
        self.table.commit(load_no, lambda: self._first_copies(load_no, raw_bars))

    def latest_load(self, before: float = math.inf) -> int:
        """Return the latest committed load number, or ``NO_LOAD``."""
        return self.table.latest_load(before)

    def read(
        self, before: float = math.inf, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the clean bars, each with the ``load_no`` that wrote it."""
        return cleaning.filter_valid_bars(self.table.read(before, only)).drop(
            "ingest_seq"
        )

    def _first_copies(self, load_no: int, raw_bars: DataFrame) -> DataFrame:
        stored = self.table.read(
            before=load_no, only=make_key_filter(raw_bars.select(*DAY_KEY))
        )
        deduped = cleaning.dedup_bars(
            raw_bars, sifted=self.latest_load(load_no) == NO_LOAD
        )
        return _filter_new_or_earlier(
            deduped, stored.select(*DAY_KEY, "ingest_seq"), DAY_KEY
        )


class BarHistory:
    """Price history in which newly downloaded bars overwrite stored bars with the same key."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*schemas.BARS, StructField("change_type", StringType())])
        self.table = UpsertTable(spark, path, schema, DAY_KEY)

    def upsert(self, load_no: int, bars: DataFrame) -> DataFrame:
        """Upsert clean bars and return the full history with ``change_type`` for this load."""
        self.table.commit(load_no, lambda: self._compared(load_no, bars))
        change_type = F.when(F.col(LOAD_NO) == load_no, F.col("change_type")).otherwise(
            "kept"
        )
        history = self.table.read(before=load_no + 1)
        return history.withColumn("change_type", change_type).drop(LOAD_NO)

    def _compared(self, load_no: int, bars: DataFrame) -> DataFrame:
        stored = self.table.read(
            before=load_no, only=make_key_filter(bars.select(*DAY_KEY))
        )
        is_unchanged = F.array(*BAR_VALUES) == F.array(
            *(f"stored.{name}" for name in BAR_VALUES)
        )
        change_type = F.when(F.col("stored").isNull(), "inserted").when(
            is_unchanged, "unchanged"
        )
        joined = _join_stored_rows(bars, stored.select(*schemas.BARS.names), DAY_KEY)
        return joined.withColumn("change_type", change_type.otherwise("updated"))


class PanelTable:
    """A persisted returns panel that can be rebuilt per ticker."""

    def __init__(
        self, spark: SparkSession, path: str, config: StrategyConfig = DEFAULTS
    ) -> None:
        self.config = config
        self.table = UpsertTable(spark, f"{path}/panel", schemas.PANEL, ["ticker"])
        self.failures = AppendTable(
            spark, f"{path}/failures", StructType([schemas.TICKER])
        )

    def rebuild(self, load_no: int, bars: DataFrame) -> None:
        """Overwrite each ticker in ``bars`` with a panel computed from those bars only."""
        # A single bar yields no panel row, so a null-date tombstone replaces the ticker's old rows.
        panel = returns_panel(bars, self.config)
        tombstones = bars.select("ticker").distinct()
        self.table.commit(
            load_no, lambda: panel.unionByName(tombstones, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Read the panel rows, each with the ``load_no`` that wrote it."""
        return self.table.read().filter(F.col("date").isNotNull())

    def rerun(self, load_no: int, bars: DataFrame, scopes: DataFrame) -> None:
        """Rebuild each scoped ticker over its date range, and report scopes that have no bars."""
        scoped_bars = filter_by_scopes(bars, scopes)
        self.rebuild(load_no, scoped_bars)
        rebuilt = self.table.changes(load_no).filter(F.col("date").isNull())
        self.failures.commit(
            load_no, lambda: scopes.join(rebuilt, "ticker", "left_anti")
        )
        log_problems(
            self.failures.changes(load_no), "Scopes without bars", logging.ERROR
        )


class DailySentimentTable:
    """Daily sentiment aggregates, maintained by adding and retracting article scores."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, schemas.DAILY_SENTIMENT, DAY_KEY)

    def update(
        self, load_no: int, added: DataFrame, retracted: DataFrame | None = None
    ) -> None:
        """Upsert the aggregates affected by the given (ticker, date, sentiment_score) rows."""
        changes = added.select(*DAY_KEY, "sentiment_score", F.lit(1).alias("sign"))
        if retracted is not None:
            changes = changes.union(
                retracted.select(*DAY_KEY, "sentiment_score", F.lit(-1))
            )
        self.table.commit(load_no, lambda: self._changed_days(load_no, changes))

    def read(
        self, before: float = math.inf, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read one row per ticker and date that has at least one article."""
        return (
            self.table.read(before, only).filter(F.col("sent_count") > 0).drop(LOAD_NO)
        )

    def _changed_days(self, load_no: int, changes: DataFrame) -> DataFrame:
        deltas = (
            changes.filter(F.col("date").isNotNull())
            .groupBy(*DAY_KEY)
            .agg(
                F.sum(F.col("sign") * F.col("sentiment_score")).alias("sent_sum"),
                F.sum("sign").alias("sent_count"),
            )
        )
        stored = self.read(
            before=load_no, only=make_key_filter(changes.select(*DAY_KEY))
        ).drop("sent_mean")
        total, count = (
            F.col(name) + F.zeroifnull(F.col("stored")[name])
            for name in ("sent_sum", "sent_count")
        )
        return _join_stored_rows(deltas, stored, DAY_KEY).withColumns(
            {
                "sent_mean": F.try_divide(total, count),
                "sent_sum": total,
                "sent_count": count,
            }
        )


class SentimentTables:
    """Scored articles and daily sentiment aggregates for all raw news loaded so far."""

    _KEY = ("ticker", "id")

    def __init__(
        self, spark: SparkSession, path: str, classifier: Classifier | None
    ) -> None:
        replaced_fields = [
            StructField("replaced_date", DateType()),
            StructField("replaced_score", DoubleType()),
        ]
        schema = StructType([*schemas.SCORED_NEWS, *replaced_fields])
        self.classifier = classifier
        self.articles = UpsertTable(spark, f"{path}/articles", schema, self._KEY)
        self.daily = DailySentimentTable(spark, f"{path}/daily")
        self.tables = self.articles, self.daily.table

    def merge(self, load_no: int, raw_news: DataFrame) -> None:
        """Score only the load's new articles and update the affected daily aggregates.

        If the load has a duplicate with a lower ``ingest_seq``, the stored article is retracted.
        """
        require_previous_load_complete(self.articles, self.daily.table, load_no)
        self.articles.commit(
            load_no, lambda: self._score_new_articles(load_no, raw_news)
        )
        changes = self.articles.changes(load_no)
        retracted = changes.select(
            "ticker",
            F.col("replaced_date").alias("date"),
            F.col("replaced_score").alias("sentiment_score"),
        )
        self.daily.update(load_no, changes, retracted)

    def _score_new_articles(self, load_no: int, raw_news: DataFrame) -> DataFrame:
        news = cleaning.normalise_news(raw_news)
        stored = self.articles.read(
            before=load_no, only=make_key_filter(news.select(*self._KEY))
        )
        stored = stored.select(*self._KEY, "ingest_seq", "date", "sentiment_score")
        # After the initial load, the join with the stored articles shuffles by key anyway.
        deduped = cleaning.dedup_news(
            news, sifted=self.articles.latest_load(load_no) == NO_LOAD
        )
        return score_news(
            _filter_new_or_earlier(deduped, stored, self._KEY), self.classifier
        ).withColumns(
            {
                "replaced_date": F.col("stored.date"),
                "replaced_score": F.col("stored.sentiment_score"),
            }
        )


class FeatureTables:
    """A feature store that is updated incrementally from new and late-arriving bars and news.

    A load recomputes each affected ticker from one lookback window before its earliest changed
    date, so the cost of adding a day does not grow with the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        classifier: Classifier | None,
        config: StrategyConfig = DEFAULTS,
    ) -> None:
        self.config = config
        self.bars = CleanBarTable(spark, f"{path}/bars")
        self.sentiment = SentimentTables(spark, f"{path}/sentiment", classifier)
        self.table = UpsertTable(spark, f"{path}/features", schemas.FEATURES, DAY_KEY)
        self.tables = self.bars.table, *self.sentiment.tables, self.table

    def refresh(self, load_no: int, raw_bars: DataFrame, raw_news: DataFrame) -> None:
        """Merge a load, recompute the affected dates and upsert the changed rows."""
        require_previous_load_complete(self.bars.table, self.table, load_no)
        self.bars.merge(load_no, raw_bars)
        self.sentiment.merge(load_no, raw_news)
        self.table.commit(load_no, lambda: self._changed_rows(load_no))

    def read(
        self, before: float = math.inf, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the feature store, excluding tombstones (deleted rows stored with null values)."""
        return (
            self.table.read(before, only)
            .filter(F.col("close").isNotNull())
            .drop(LOAD_NO)
        )

    def marking_new(self, load_no: int) -> DataFrame:
        """Read the feature store as of a load, flagging the rows it inserted with ``is_new``."""
        snapshot = self.table.with_previous(load_no, "close").filter(
            F.col("close").isNotNull()
        )
        return snapshot.select(
            *schemas.FEATURES.names, F.isnull("previous_close").alias("is_new")
        )

    def _features(self, bars: DataFrame, sentiment: DataFrame) -> DataFrame:
        return returns_panel(
            merge_sentiment(bars, sentiment, spread_out=True), self.config
        )

    def _changed_rows(self, load_no: int) -> DataFrame:
        config = self.config
        sentiment = self.sentiment.daily
        next_load_no = load_no + 1
        if self.table.latest_load(before=load_no) == NO_LOAD:
            return self._features(
                self.bars.read(next_load_no), sentiment.read(next_load_no)
            )
        new_bars = self.bars.table.changes(load_no).select(*DAY_KEY)
        start_dates = get_start_dates(
            new_bars.union(sentiment.table.changes(load_no).select(*DAY_KEY))
        )
        lookback = config.forward_horizon + max(
            config.vol_lookback, config.volume_lookback
        )
        lookback_bars = checkpointed(
            read_lookback_rows(self.bars, load_no, start_dates, lookback)
        )
        # A change also affects the forward returns of the bars immediately before it.
        relabelled = get_latest_rows(lookback_bars, config.forward_horizon).select(
            "ticker", "date"
        )
        filter_affected = make_start_date_filter(
            get_start_dates(relabelled.union(start_dates))
        )
        bars = read_rows_from_start(self.bars, next_load_no, start_dates).unionByName(
            lookback_bars
        )
        rebuilt = filter_affected(
            self._features(bars, sentiment.read(next_load_no, filter_affected))
        )
        stored = self.read(load_no, filter_affected)
        values = F.struct(
            *(name for name in schemas.FEATURES.names if name not in DAY_KEY)
        )
        return (
            rebuilt.select(*DAY_KEY, values.alias("new"))
            .join(stored.select(*DAY_KEY, values.alias("old")), DAY_KEY, "full")
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .select(*DAY_KEY, "new.*")
        )


class IncrementalLedger:
    """An append-only ledger that resumes from each account's saved closing state."""

    def __init__(
        self, spark: SparkSession, path: str, config: StrategyConfig = DEFAULTS
    ) -> None:
        peak_field, drawdown_field = (
            StructField(name, DoubleType()) for name in ("peak_nav", "drawdown")
        )
        ledger_schema = StructType([*schemas.LEDGER, peak_field, drawdown_field])
        state_columns = [
            "ticker",
            "date",
            "ingest_seq",
            "position_weight",
            "nav",
            "peak_nav",
        ]
        state_schema = StructType([ledger_schema[name] for name in state_columns])
        self.config = config
        self.ledger = AppendTable(spark, f"{path}/ledger", ledger_schema)
        self.state = UpsertTable(spark, f"{path}/state", state_schema, ["ticker"])
        self.tables = self.ledger, self.state

    def book(self, load_no: int, targets: DataFrame) -> None:
        """Append validated rows to the ledger and save the state of the affected accounts.

        Rows at or before an account's latest entry are ignored, so history is never rewritten.
        """
        require_previous_load_complete(self.ledger, self.state, load_no)
        self.ledger.commit(load_no, lambda: self._booked_rows(load_no, targets))
        sort_key = F.struct("date", "ingest_seq")
        state_aggs = [
            F.max_by(name, sort_key).alias(name) for name in self.state.schema.names[1:]
        ]
        new_entries = self.ledger.changes(load_no)
        self.state.commit(
            load_no, lambda: new_entries.groupBy("ticker").agg(*state_aggs)
        )

    def _booked_rows(self, load_no: int, targets: DataFrame) -> DataFrame:
        state = self.state.read(before=load_no).select(
            "ticker", F.struct("*").alias("state")
        )
        is_new = F.struct("date", "ingest_seq") > F.struct(
            "state.date", "state.ingest_seq"
        )
        accounts = get_account_series(targets)
        targets_with_state = accounts.attach(accounts.split(targets), state, "left")
        new_rows = targets_with_state.filter(F.col("state").isNull() | is_new)
        ledger = position_ledger(new_rows, self.config, opening=F.col("state"))
        peak_nav = running_max(F.greatest("nav", "state.peak_nav"))
        ledger_with_peaks = accounts.accumulate(ledger, peak_nav=peak_nav)
        return ledger_with_peaks.withColumn(
            "drawdown", drawdown(F.col("nav"), F.col("peak_nav"))
        )
