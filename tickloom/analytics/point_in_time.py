"""Point-in-time replay of each Friday's decision, using only rows loaded by that weekend.

Decisions never depend on later dates, so a ticker's Fridays share one snapshot until late-arriving
data revises its history. Decisions also use a fixed lookback of recent bars, so each bar is
replicated only for revisions made while it can be in that lookback (about 17 weeks by default).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.calendar import is_rebalance_day, utc_date
from tickloom.operators.cleaning import (
    get_article_key_columns,
    normalise_news,
    filter_valid_bars,
)
from tickloom.operators.copies import deduplicate_keep_first
from tickloom.operators.features import returns_panel
from tickloom.operators.ledger import compute_capped_positions, compute_nav
from tickloom.operators.portfolio import compute_portfolio_targets
from tickloom.operators.scopes import filter_by_scopes
from tickloom.operators.sentiment import is_cheap, score_news
from tickloom.operators.signals import alpha_signals
from tickloom.plans.strategy import Strategy
from tickloom.runtime import spread
from tickloom.schemas import BAR_VALUES, DAY_KEY

_BARS_PER_WEEK = 5


def point_in_time_backtest(strategy: Strategy) -> DataFrame:
    """Compare the point-in-time and hindsight backtests for each ticker and Friday.

    The point-in-time account uses hindsight returns and does not trade when no target was known.
    """
    hindsight_aliases = {
        "target_weight_raw": "hindsight_target",
        "nav": "hindsight_nav",
    }
    ledger = strategy.ledger().select(
        *DAY_KEY, "ret_1d", "exec_cost_bps", *hindsight_aliases
    )
    joined = ledger.withColumnsRenamed(hindsight_aliases).join(
        point_in_time_targets(strategy), DAY_KEY, "left"
    )
    scheduled = joined.withColumn(
        "is_rebalance", F.col("target_weight_raw").isNotNull()
    )
    positions = compute_capped_positions(
        spread(scheduled, "ticker"), strategy.config.max_turnover
    )
    replayed_ledger = compute_nav(positions, strategy.config.initial_capital)
    return replayed_ledger.filter(_is_friday()).select(
        *DAY_KEY,
        F.col("alpha_combined").alias("known_alpha"),
        F.col("target_weight_raw").alias("known_target"),
        F.col("position_weight").alias("known_weight"),
        F.col("nav").alias("known_nav"),
        *hindsight_aliases.values(),
    )


def point_in_time_targets(strategy: Strategy) -> DataFrame:
    """Compute each Friday's combined alpha and target as of the next Monday, 00:00 UTC.

    Only rows loaded before that cutoff are used. Fridays with no valid bar by then are omitted.
    """
    config = strategy.config
    alphas = alpha_signals(returns_panel(_build_snapshots(strategy), config), config)
    decisions = compute_portfolio_targets(alphas, config).dropna(subset="decides")
    return decisions.select(
        F.col("decides").alias("ticker"), "date", "alpha_combined", "target_weight_raw"
    )


def _build_snapshots(strategy: Strategy) -> DataFrame:
    """Build a snapshot of the bars and sentiment known between each ticker's successive revisions.

    Each snapshot gets a synthetic ticker so that operators process it independently. ``decides``
    holds the original ticker on the Fridays that the snapshot applies to.
    """
    scopes = strategy.scopes
    lookback_bars = strategy.config.bars_per_decision
    week = F.col("week")
    raw_bars = (
        strategy.raw_bars
        if scopes is None
        else filter_by_scopes(strategy.raw_bars, scopes)
    )
    first_week = F.col("first_week")
    last_week = F.col("last_week")

    def filter_active_weeks(weeks: Column | str) -> Column:
        return F.filter(weeks, lambda w: (w > first_week) & (w <= last_week))

    bar_revisions = F.array_compact(
        F.array(F.when(first_week > _first_decision_week(), first_week), "replaced")
    )
    row_revisions = F.concat(
        bar_revisions, F.coalesce(filter_active_weeks(F.col("moves.week")), F.array())
    )
    ticker_revisions = F.collect_list(
        F.when(F.size(row_revisions) > 0, row_revisions)
    ).over(Window.partitionBy("ticker"))
    bars = (
        _bar_versions(raw_bars, lookback_bars)
        .join(_sentiment_deltas(strategy).hint("merge"), DAY_KEY, "left")
        .transform(spread, "ticker")
        .withColumn(
            "revisions", F.sort_array(F.array_distinct(F.flatten(ticker_revisions)))
        )
        .withColumn("earlier", F.size(F.filter("revisions", lambda w: w <= first_week)))
    )
    snapshot_weeks = F.posexplode(
        F.concat(F.array(first_week), filter_active_weeks("revisions"))
    ).alias("later", "week")
    known_deltas = F.filter("moves", lambda delta: delta["week"] <= week)
    score_sum, score_count = (
        F.aggregate(known_deltas[field], F.lit(0.0), lambda acc, x: acc + x)
        for field in ("sum", "n")
    )
    snapshots = bars.select("*", snapshot_weeks).select(
        F.concat_ws(" ", F.col("earlier") + F.col("later"), "ticker").alias("ticker"),
        F.when(_is_friday() & (week == _first_decision_week()), F.col("ticker")).alias(
            "decides"
        ),
        "date",
        *BAR_VALUES,
        F.try_divide(score_sum, score_count).alias("sent_mean"),
    )
    return spread(
        snapshots, "ticker", grows_to=raw_bars.count() * lookback_bars // _BARS_PER_WEEK
    )


def _is_friday() -> Column:
    return is_rebalance_day(F.col("date"), "W-FRI")


def _week_index(date_col: Column) -> Column:
    """Return the Monday-to-Sunday week index since the Unix epoch, which was a Thursday."""
    return F.floor((F.unix_date(date_col) + 3) / 7)


def _first_decision_week() -> Column:
    """Return the first week whose decision could use a bar. Weekend bars roll to the next week."""
    return _week_index(F.date_add("date", 2))


def _deduplicate_by_load_week(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key and ``loaded`` week, limiting each key to one version a week."""
    with_load_week = df.withColumn("loaded", _week_index(utc_date(F.col("loaded_at"))))
    return deduplicate_keep_first(with_load_week, ["loaded", *keys])


def _build_version_history(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return versions that ever rank first by ``ingest_seq``, with their ``replaced`` week, if any."""
    ingest_window = Window.partitionBy(*keys).orderBy("ingest_seq")
    replaced_week = F.min("loaded").over(
        ingest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("replaced", replaced_week).filter(
        "replaced IS NULL OR replaced > loaded"
    )


def _bar_versions(raw_bars: DataFrame, lookback_bars: int) -> DataFrame:
    """Return each bar's valid versions, with the first and last decision week that may use them."""
    first_week = F.greatest("loaded", _first_decision_week())
    ticker_partition = Window.partitionBy("ticker")
    # A bar expires once enough later bars have arrived in their final version. A wider window
    # could only expire it sooner, and retaining it too long does not affect any decision.
    forward_window = ticker_partition.orderBy("date", "ingest_seq").rowsBetween(
        1, 3 * lookback_bars // 2
    )
    arrival_weeks = F.collect_list(
        F.when(F.col("replaced").isNull(), F.col("first_week"))
    ).over(forward_window)
    expiry_week = F.get(F.sort_array(arrival_weeks), lookback_bars - 1)
    last_week = F.least(
        F.col("replaced") - 1,
        expiry_week - 1,
        F.max("first_week").over(ticker_partition),
    )
    deduplicated = spread(_deduplicate_by_load_week(raw_bars, DAY_KEY), "ticker")
    bars = filter_valid_bars(_build_version_history(deduplicated, DAY_KEY)).withColumn(
        "first_week", first_week
    )
    return bars.withColumn("last_week", last_week).filter("first_week <= last_week")


def _sentiment_deltas(strategy: Strategy) -> DataFrame:
    """Collect weekly deltas of the sentiment score sum and count as ``moves``, per ticker and day."""
    news = normalise_news(strategy.raw_news)
    keys = get_article_key_columns(news) or ["ingest_seq"]
    if is_cheap(strategy.classifier):
        required_cols = dict.fromkeys(
            [*keys, *DAY_KEY, "ingest_seq", "loaded_at", "sentiment_score"]
        )
        scored_news = _deduplicate_by_load_week(
            score_news(news, strategy.classifier).select(*required_cols), keys
        )
    else:
        scored_news = score_news(
            _deduplicate_by_load_week(news, keys), strategy.classifier
        )
    events = F.stack(F.lit(2), "loaded", F.lit(1), "replaced", F.lit(-1)).alias(
        "week", "sign"
    )
    return (
        _build_version_history(scored_news, keys)
        .select(*DAY_KEY, "sentiment_score", events)
        .dropna()
        .groupBy(*DAY_KEY, "week")
        .agg(
            F.sum(F.col("sign") * F.col("sentiment_score")).alias("sum"),
            F.sum("sign").alias("n"),
        )
        .groupBy(*DAY_KEY)
        .agg(F.collect_list(F.struct("week", "sum", "n")).alias("moves"))
    )
