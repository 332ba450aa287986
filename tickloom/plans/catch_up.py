"""A persisted run of the full strategy, updated incrementally from price and news downloads."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom import schemas
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions.windows import ticker_window, expanding_window
from tickloom.operators.cleaning import clean_market
from tickloom.operators.features import feature_store, merge_sentiment, returns_panel
from tickloom.operators.ledger import position_ledger
from tickloom.operators.metrics import METRICS
from tickloom.operators.portfolio import compute_portfolio_targets
from tickloom.operators.sentiment import Classifier
from tickloom.operators.signals import alpha_signals
from tickloom.operators.totals import TOTALS, metrics_from_totals, with_running_totals
from tickloom.operators.validation import REQUIRED_COLUMNS, assert_valid_targets
from tickloom.plans.controls import (
    KillSwitch,
    environment_switch,
    log_problems,
    stop_if,
)
from tickloom.plans.incremental import (
    BarHistory,
    SentimentTables,
    require_previous_load_complete,
)
from tickloom.plans.lookback import (
    get_start_dates,
    read_lookback_rows,
    read_rows_from_start,
)
from tickloom.runtime import checkpointed, spread
from tickloom.schemas import DAY_KEY
from tickloom.sources import responses
from tickloom.sources.loads import (
    LOAD_NO,
    NO_LOAD,
    AppendTable,
    UpsertTable,
    make_key_filter,
)

_LEDGER_SCHEMA = StructType(
    [*(field for field in schemas.LEDGER if field != schemas.INGEST_SEQ), TOTALS]
)
_METRICS_SCHEMA = StructType(
    [schemas.TICKER, *(StructField(name, DoubleType()) for name in METRICS)]
)
_FAILURES_SCHEMA = StructType([schemas.RESPONSE_ID, schemas.TICKER]).add(
    "reason", "string"
)
_PAGES_SCHEMA = StructType([schemas.RESPONSE_ID, schemas.TICKER, schemas.PAGE_NO])


class IncrementalRun:
    """Incrementally maintained tables for each strategy stage, always equal to a full recompute.

    A load scores only its new articles. It recomputes each ticker from one lookback period before
    its first changed date, and writes only the affected dates. Each account resumes from the
    preceding stored row, whose running totals are also used to update its metrics. A new day
    therefore costs about one row per ticker in each table, regardless of history length.

    To resume an interrupted load, rerun it with the same load number. Every load must use the same
    classifier and configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        classifier: Classifier | None,
        config: StrategyConfig = DEFAULTS,
        kill_switch: KillSwitch = environment_switch,
    ) -> None:
        self.config = config
        self.kill_switch = kill_switch
        self.bars = BarHistory(spark, f"{path}/bars")
        self.sentiment = SentimentTables(spark, f"{path}/sentiment", classifier)
        self.features = UpsertTable(
            spark, f"{path}/features", schemas.FEATURES, DAY_KEY
        )
        self.targets = UpsertTable(spark, f"{path}/targets", schemas.TARGETS, DAY_KEY)
        self.ledger = UpsertTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, DAY_KEY)
        self.metrics = UpsertTable(
            spark, f"{path}/metrics", _METRICS_SCHEMA, ["ticker"]
        )
        self.failed_downloads = AppendTable(
            spark, f"{path}/failed_downloads", _FAILURES_SCHEMA
        )
        self.unreadable_pages = AppendTable(
            spark, f"{path}/unreadable_pages", _PAGES_SCHEMA
        )
        self.tables = (
            *(self.bars.table, *self.sentiment.tables),
            *(self.features, self.targets, self.ledger, self.metrics),
            *(self.failed_downloads, self.unreadable_pages),
        )

    def begin(self, load_no: int, raw_bars: DataFrame, raw_news: DataFrame) -> None:
        """Run the strategy over historical data as the initial load."""
        require_previous_load_complete(self.bars.table, self.metrics, load_no)
        self._apply(load_no, raw_bars, raw_news)

    def catch_up(
        self, load_no: int, bar_responses: DataFrame, news_pages: DataFrame
    ) -> None:
        """Apply downloads as an incremental load. Bars are upserted; articles are insert-only.

        Failed downloads are reported and otherwise ignored.
        """
        require_previous_load_complete(self.bars.table, self.metrics, load_no)
        prices = checkpointed(responses.parse_bar_responses(bar_responses))
        pages = checkpointed(responses.parse_news_pages(news_pages))
        self.failed_downloads.commit(
            load_no, lambda: responses.failed_downloads(prices)
        )
        self.unreadable_pages.commit(load_no, lambda: responses.unreadable_pages(pages))
        log_problems(
            self.failed_downloads.changes(load_no), "Price downloads without bars"
        )
        log_problems(self.unreadable_pages.changes(load_no), "Unreadable news pages")

        existing_articles = self.sentiment.articles.versions(before=load_no)
        ingest_seq = F.col("ingest_seq") + (
            existing_articles.agg(F.max("ingest_seq")).first()[0] or 0
        )
        articles = responses.flatten_news(pages).withColumn("ingest_seq", ingest_seq)
        self._apply(load_no, responses.flatten_bars(prices), articles)

    def read_ledger(self) -> DataFrame:
        """Return the current daily ledger for all tickers."""
        return self.ledger.read().drop(LOAD_NO, TOTALS.name)

    def restated_ledger(self, load_no: int) -> DataFrame:
        """Return the ledger as of a load, with each row's ``previous_nav`` (null for new rows)."""
        return self.ledger.with_previous(load_no, "nav").drop(LOAD_NO, TOTALS.name)

    def _apply(self, load_no: int, raw_bars: DataFrame, raw_news: DataFrame) -> None:
        is_initial_load = self.metrics.latest_load(before=load_no) == NO_LOAD
        self.bars.upsert(load_no, clean_market(raw_bars, sifted=is_initial_load))
        self.sentiment.merge(load_no, raw_news)
        if is_initial_load:
            self._size_all_days(load_no)
        else:
            self._size_changed_days(load_no)
        self.ledger.commit(load_no, lambda: self._rebooked(load_no))
        self.metrics.commit(
            load_no, lambda: metrics_from_totals(self.ledger.changes(load_no))
        )

    def _size_all_days(self, load_no: int) -> None:
        """Write features and targets for the initial load, which needs no change tracking."""
        bars = self.bars.table.changes(load_no).select(*schemas.BARS.names)
        panel = merge_sentiment(
            bars, self.sentiment.daily.read(before=load_no + 1), spread_out=True
        )
        self.features.commit(load_no, lambda: returns_panel(panel, self.config))
        stop_if(self.kill_switch, "targets")
        self.targets.commit(
            load_no, lambda: self._sized(self.features.changes(load_no))
        )

    def _size_changed_days(self, load_no: int) -> None:
        get_recent_features = cache(
            lambda: checkpointed(self._features(self._recent_days(load_no)))
        )
        self.features.commit(
            load_no, lambda: get_recent_features().filter("features_change")
        )
        stop_if(self.kill_switch, "targets")
        self.targets.commit(
            load_no, lambda: self._sized(get_recent_features()).filter("target_changes")
        )

    def _recent_days(self, load_no: int) -> DataFrame:
        """Read bars and sentiment from one lookback before each ticker's first change; flag changes."""
        table, next_load_no = self.bars.table, load_no + 1
        is_changed = (F.col(LOAD_NO) == load_no) & (F.col("change_type") != "unchanged")
        sentiment_changes = self.sentiment.daily.table.changes(load_no).select(*DAY_KEY)
        start_dates = get_start_dates(
            table.changes(load_no)
            .filter(is_changed)
            .select(*DAY_KEY)
            .union(sentiment_changes)
        )
        lookback = self.config.bars_per_decision + self.config.forward_horizon
        lookback_bars = read_lookback_rows(table, load_no, start_dates, lookback)
        bars = checkpointed(
            read_rows_from_start(table, next_load_no, start_dates).unionByName(
                lookback_bars
            )
        )
        sentiment = self.sentiment.daily.read(
            before=next_load_no, only=make_key_filter(bars.select(*DAY_KEY))
        )
        flagged = bars.join(
            sentiment_changes.withColumn("new_news", F.lit(True)), DAY_KEY, "left"
        )
        return feature_store(
            flagged.fillna(False, "new_news").withColumn("new_bar", is_changed),
            sentiment,
        )

    def _features(self, panel: DataFrame) -> DataFrame:
        """Compute features and flag the rows whose features or target are affected by a change."""
        config = self.config
        new_bar = F.col("new_bar")
        new_news = F.col("new_news")
        change_flags = {
            "bar_before": _any_in_lookback(
                new_bar, max(config.vol_lookback, config.volume_lookback)
            ),
            "bar_after": F.max(new_bar).over(
                ticker_window().rowsBetween(1, config.forward_horizon)
            ),
            "target_changes": _any_in_lookback(
                new_bar | new_news, config.bars_per_decision - 1
            ),
        }
        features = returns_panel(
            spread(panel, "ticker").withColumns(change_flags), config
        )
        # Bars are never deleted, so a forward return that is null now was also null before.
        label_changed = F.col("bar_after") & F.col("fwd_ret_5d").isNotNull()
        return features.withColumn(
            "features_change", F.col("bar_before") | new_news | label_changed
        )

    def _sized(self, features: DataFrame) -> DataFrame:
        alphas = alpha_signals(spread(features, "ticker"), self.config)
        return compute_portfolio_targets(alphas, self.config)

    def _rebooked(self, load_no: int) -> DataFrame:
        """Recompute each account from its first changed target, resuming from the preceding row."""
        start_dates = get_start_dates(self.targets.changes(load_no))
        opening = F.col("opening")
        targets = read_rows_from_start(self.targets, load_no + 1, start_dates).select(
            *REQUIRED_COLUMNS
        )
        state = F.struct("position_weight", "nav", TOTALS.name).alias("opening")
        opening_states = read_lookback_rows(
            self.ledger, load_no, start_dates, 1
        ).select("ticker", state)
        ledger_inputs = spread(assert_valid_targets(targets), "ticker").join(
            opening_states, "ticker", "left"
        )
        ledger = position_ledger(ledger_inputs, self.config, opening=opening)
        return with_running_totals(ledger, opening[TOTALS.name])


def _any_in_lookback(condition: Column, lookback: int) -> Column:
    """Return whether ``condition`` holds on this row or any of the ticker's prior ``lookback`` rows."""
    match_count = F.count_if(condition).over(expanding_window(ticker_window()))
    return match_count > F.lag(match_count, lookback + 1, 0).over(ticker_window())
