"""The position ledger: each account's weight, trades, costs and net asset value.

An account earns each day's return on its previous weight. On a rebalance day it then trades toward
its target and pays transaction costs. Cash earns no interest, and weights do not drift.

Only the weight is a true recurrence, and it is independent of capital. Weights are therefore
computed with one fold over the rebalance rows, and all monetary values with a running product.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, Settings
from tickloom.functions import accounting
from tickloom.functions.calendar import is_rebalance_day
from tickloom.functions.numeric import scan
from tickloom.operators.series import (
    SEGMENT,
    Series,
    is_in_split_series,
    has_split_series,
    running_last,
    running_product,
)
from tickloom.runtime import broadcast_if_small, checkpointed
from tickloom.schemas import LEDGER_VALUES

BY_TICKER = ("ticker",)

SEGMENTS_PER_LEG = 100
"""Number of sequentially dependent segments that a task folds in one batch (a leg)."""


def get_account_series(df: DataFrame, by: Sequence[str] = BY_TICKER) -> Series:
    """Return the series keyed on ``by`` and ordered by date, then by ``ingest_seq`` if present."""
    return Series(
        tuple(by), ("date", "ingest_seq") if "ingest_seq" in df.columns else ("date",)
    )


def with_rebalance_flag(df: DataFrame, frequency: Column | str) -> DataFrame:
    """Add ``is_rebalance``. A scheduled day without a row is skipped, not rescheduled."""
    return df.withColumn("is_rebalance", is_rebalance_day(F.col("date"), frequency))


def compute_capped_positions(
    targets: DataFrame,
    max_turnover: Column | float,
    by: Sequence[str] = BY_TICKER,
    opening_weight: Column | float = 0.0,
) -> DataFrame:
    """Add ``previous_weight`` and ``position_weight`` to targets with an ``is_rebalance`` column.

    The rows of each account, or account segment, are collected into two arrays, and only the
    rebalance array is sorted and folded. Targets that may have duplicate dates must come from
    ``filter_valid_targets`` or ``Series.split``, which bound the size of those arrays.
    """
    accounts = get_account_series(targets, by)
    group_cols = accounts.groups(targets)
    value_cols = [
        name for name in targets.columns if name not in (*group_cols, *accounts.order)
    ]
    row = F.struct(*accounts.order, *value_cols)
    is_rebalance = F.col("is_rebalance")
    grouped = targets.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.when(is_rebalance, row))).alias("trades"),
        F.collect_list(F.when(is_rebalance, None).otherwise(row)).alias("holds"),
        F.first(F.lit(max_turnover)).alias("cap"),
        F.first(F.lit(opening_weight)).alias("opening"),
    )
    grouped = grouped.withColumn("wanted", F.col("trades.target_weight_raw"))
    if has_split_series(targets):
        segments = grouped.filter(is_in_split_series()).select(
            *group_cols, "wanted", "cap", "opening"
        )
        openings = _compute_segment_opening_weights(
            checkpointed(segments.filter(F.size("wanted") > 0)), accounts
        )
        grouped = grouped.join(openings, group_cols, "left")
        grouped = grouped.withColumn("opening", F.coalesce("handed_on", "opening"))

    weights = scan(F.col("wanted"), F.col("opening"), _rebalance)
    zipped = F.arrays_zip(
        F.concat("trades", "holds").alias("row"), weights.alias("traded_to")
    )
    exploded = grouped.select(*group_cols, F.inline(zipped)).select(
        *group_cols, "row.*", "traded_to"
    )
    position_weight = running_last(F.col("traded_to"))
    weight_cols = {
        "previous_weight": position_weight.before(),
        "position_weight": position_weight,
    }
    return accounts.accumulate(exploded, **weight_cols).select(
        *targets.columns,
        *(F.coalesce(name, F.lit(opening_weight)).alias(name) for name in weight_cols),
    )


def compute_nav(
    positions: DataFrame,
    initial_capital: Column | float,
    by: Sequence[str] = BY_TICKER,
    opening_nav: Column | None = None,
) -> DataFrame:
    """Add ``nav``, ``turnover``, ``trade_cost`` and ``strategy_ret_1d``.

    ``positions`` is the output of ``compute_capped_positions``.
    """
    turnover = accounting.turnover(F.col("position_weight"), F.col("previous_weight"))
    gross_growth = 1.0 + F.col("previous_weight") * F.col("ret_1d")
    cost_rate = accounting.trade_cost(1.0, turnover, F.col("exec_cost_bps"))
    growth = running_product(gross_growth * (1.0 - cost_rate))
    growth_df = get_account_series(positions, by).accumulate(
        positions, _now=growth, _then=growth.before()
    )

    opening_nav_col = F.lit(opening_nav)
    capital = F.coalesce(opening_nav_col, F.lit(initial_capital))
    nav = capital * F.col("_now")
    prev_nav = capital * F.col("_then")
    ledger_cols = {
        "nav": nav,
        "turnover": turnover,
        "trade_cost": F.coalesce(prev_nav, capital) * gross_growth * cost_rate,
        "strategy_ret_1d": accounting.strategy_return(
            nav, F.coalesce(prev_nav, opening_nav_col)
        ),
    }
    return growth_df.withColumns(ledger_cols).drop("_now", "_then")


def position_ledger(
    targets: DataFrame,
    config: Settings = DEFAULTS,
    by: Sequence[str] = BY_TICKER,
    opening: Column | None = None,
) -> DataFrame:
    """Add ``nav``, ``position_weight``, ``turnover``, ``trade_cost`` and ``strategy_ret_1d``.

    Args:
        targets: validated rows. All their columns are kept, so select the needed ones first.
        config: provides the rebalance frequency, initial capital and turnover cap.
        by: the columns that identify an account.
        opening: a struct with the ``position_weight`` and ``nav`` that the row's account
            resumes from; null for a new account.
    """
    targets = targets.drop(*LEDGER_VALUES)
    weight, nav = 0.0, None
    if opening is not None:
        weight = F.zeroifnull(opening["position_weight"])
        nav = opening["nav"]
    flagged_df = with_rebalance_flag(targets, config.rebalance_freq)
    positions = compute_capped_positions(flagged_df, config.max_turnover, by, weight)
    ledger = compute_nav(positions, config.initial_capital, by, nav)
    return ledger.select(*targets.columns, *LEDGER_VALUES)


def _rebalance(weight: Column, target: Column) -> Column:
    return accounting.step_toward_target(weight, target, F.col("cap"))


def _closing_weight(opening: Column, wanted: Column) -> Column:
    return F.aggregate(wanted, opening, _rebalance)


def _compute_segment_opening_weights(
    segments: DataFrame, accounts: Series
) -> DataFrame:
    """Compute ``handed_on``, the previous segment's closing weight, for each account segment.

    All chains are folded in parallel, one leg at a time, each leg starting from the previous leg's
    closing weight. Each segment is therefore folded three times here, regardless of chain length.
    """
    chain_key = [*accounts.keys, "chain"]
    chained = checkpointed(
        segments.join(
            _assign_segment_chains(segments, accounts), accounts.groups(segments)
        )
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct(SEGMENT, "wanted"))).alias(
        "parts"
    )
    closing_weights = scan(
        F.col("parts.wanted"), F.col("opening"), _closing_weight
    ).alias("closing")
    closing_rows = F.inline(
        F.arrays_zip(F.col("parts")[SEGMENT].alias(SEGMENT), closing_weights)
    )
    openings = chained.select(*chain_key, "opening").distinct()
    legs = []
    for leg in range(chained.select("leg").distinct().count() or 1):
        leg_df = (
            chained.filter(F.col("leg") == leg)
            .groupBy(*chain_key, "cap")
            .agg(sorted_segments)
        )
        legs.append(
            checkpointed(
                leg_df.join(openings, chain_key).select(*chain_key, closing_rows)
            )
        )
        openings = (
            legs[-1]
            .groupBy(*chain_key)
            .agg(F.max_by("closing", SEGMENT).alias("opening"))
        )
    prev_closing_weight = F.lag("closing").over(accounts.segments()).alias("handed_on")
    return reduce(DataFrame.union, legs).select(
        *accounts.groups(segments), prev_closing_weight
    )


def _assign_segment_chains(segments: DataFrame, accounts: Series) -> DataFrame:
    """Assign each segment to an independent ``chain`` and to a batch (``leg``) within it.

    The closing weight is non-decreasing in the opening weight. If a segment closes at the same
    weight from the account's minimum and maximum possible weights, as nearly all do, its closing
    weight is independent of its opening weight and it starts a new chain.
    """
    keys = list(accounts.keys)
    targets = F.col("wanted")
    weight_bounds = segments.groupBy(*keys).agg(
        F.min(F.least("opening", F.array_min(targets))).alias("lowest"),
        F.max(F.greatest("opening", F.array_max(targets))).alias("highest"),
    )
    converges = _closing_weight(F.col("lowest"), targets) == _closing_weight(
        F.col("highest"), targets
    )
    index_in_chain = (
        F.row_number().over(Window.partitionBy(*keys, "chain").orderBy(SEGMENT)) - 1
    )
    return (
        segments.join(broadcast_if_small(checkpointed(weight_bounds)), keys)
        .select(*keys, SEGMENT, converges.alias("forgets"))
        .withColumn("chain", F.count_if("forgets").over(accounts.segments()))
        .withColumn("leg", F.floor(index_in_chain / SEGMENTS_PER_LEG))
    )
