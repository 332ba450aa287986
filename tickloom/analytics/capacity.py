"""Strategy capacity analysis under a daily volume participation limit.

Each rebalance sets a target weight, which the account reaches through daily partial fills. Fills
depend on account capital, so unlike in the ledger, weight and NAV form a single recurrence. It is
computed as a fold over each ticker's history, whose size is bounded by the calendar, for all
capital levels in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.trading import WEIGHT_NOISE
from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.errors import InvalidConfig
from tickloom.functions.accounting import (
    step_toward_target,
    strategy_return,
    trade_cost,
    turnover,
)
from tickloom.functions.numeric import scan
from tickloom.functions.performance import total_return
from tickloom.operators.ledger import (
    get_account_series,
    position_ledger,
    with_rebalance_flag,
)
from tickloom.operators.metrics import metric_aggregates, with_drawdown
from tickloom.operators.series import running_last
from tickloom.operators.validation import (
    LEDGER_INPUT_COLUMNS,
    REQUIRED_COLUMNS,
    assert_valid_targets,
)

CAPITAL_LEVELS = (100_000, 10_000_000, 1_000_000_000)
MAX_PARTICIPATION_RATE = 0.05

_ACCOUNT_KEYS = ("ticker", "initial_capital")
_REPORT_METRICS = (
    "total_return",
    "sharpe",
    "max_drawdown",
    "avg_turnover",
    "total_cost",
)


def daily_fills(
    targets: DataFrame,
    capitals: Sequence[int] = CAPITAL_LEVELS,
    participation_rate: float = MAX_PARTICIPATION_RATE,
    config: StrategyConfig = DEFAULTS,
) -> DataFrame:
    """Build a volume-limited ledger for each ticker and ``initial_capital``.

    ``targets`` must include ``dollar_volume``. ``unfilled_weight`` is the remaining gap to the
    target weight, which the next rebalance replaces. ``unlimited_nav`` is the NAV of the
    unconstrained account, whose trades fill immediately. An invalid target fails the job.
    """
    if not capitals or min(capitals) <= 0 or not participation_rate >= 0:
        raise InvalidConfig(
            "capitals must be positive, and the share of volume not negative"
        )

    def update_state(state: Column, day: Column) -> Column:
        capital = state["nav"] * (1.0 + state["weight"] * day["ret_1d"])
        new_target = step_toward_target(
            state["weight"], day["target_weight_raw"], config.max_turnover
        )
        target_weight = F.when(day["is_rebalance"], new_target).otherwise(state["goal"])
        max_step = F.greatest(
            F.try_divide(participation_rate * day["dollar_volume"], capital), F.lit(0.0)
        )
        weight = step_toward_target(state["weight"], target_weight, max_step)
        cost_rate = trade_cost(
            1.0, turnover(weight, state["weight"]), day["exec_cost_bps"]
        )
        return _state_struct(capital * (1.0 - cost_rate), weight, target_weight)

    valid_targets = assert_valid_targets(targets).select(
        *REQUIRED_COLUMNS, "dollar_volume"
    )
    unlimited_ledger = position_ledger(valid_targets, config).withColumnRenamed(
        "nav", "unlimited_nav"
    )
    day = F.struct(
        "date", "is_rebalance", *LEDGER_INPUT_COLUMNS, "dollar_volume", "unlimited_nav"
    )
    initial_state = _state_struct(
        F.col("initial_capital").cast("double"), F.lit(0.0), F.lit(0.0)
    )
    daily_states = F.arrays_zip(
        "day", scan(F.col("day"), initial_state, update_state).alias("state")
    )
    df = (
        with_rebalance_flag(unlimited_ledger, config.rebalance_freq)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(day)).alias("day"))
        .withColumn(
            "initial_capital",
            F.explode(F.lit(sorted(set(capitals))).cast("array<long>")),
        )
        .select(*_ACCOUNT_KEYS, F.inline(daily_states))
        .select(*_ACCOUNT_KEYS, "day.*", "state")
    )
    df = get_account_series(df, _ACCOUNT_KEYS).accumulate(
        df, before=running_last(F.col("state")).before()
    )

    curr_state = F.col("state")
    prev_state = F.coalesce("before", initial_state)
    daily_turnover = turnover(curr_state["weight"], prev_state["weight"])
    pre_trade_nav = prev_state["nav"] * (1.0 + prev_state["weight"] * F.col("ret_1d"))
    return df.select(
        *_ACCOUNT_KEYS,
        "date",
        curr_state["nav"].alias("nav"),
        curr_state["weight"].alias("position_weight"),
        daily_turnover.alias("turnover"),
        trade_cost(pre_trade_nav, daily_turnover, F.col("exec_cost_bps")).alias(
            "trade_cost"
        ),
        strategy_return(curr_state["nav"], F.col("before.nav")).alias(
            "strategy_ret_1d"
        ),
        (curr_state["goal"] - curr_state["weight"]).alias("unfilled_weight"),
        "unlimited_nav",
    )


def capacity_report(fills: DataFrame) -> DataFrame:
    """Report unfilled days, performance metrics and return impact per ticker and capital level."""
    metrics = metric_aggregates()
    unfilled = F.abs("unfilled_weight")
    unlimited_return = total_return(F.col("unlimited_nav"), F.col("row_no"))
    return_change = F.when(
        F.max(unfilled) > 0, metrics["total_return"] - unlimited_return
    ).otherwise(0.0)
    accounts = with_drawdown(fills, _ACCOUNT_KEYS).groupBy(*_ACCOUNT_KEYS)
    return accounts.agg(
        F.count_if(unfilled > WEIGHT_NOISE).alias("unfilled_days"),
        *(metrics[name].alias(name) for name in _REPORT_METRICS),
        return_change.alias("return_change"),
    )


def _state_struct(nav: Column, weight: Column, target_weight: Column) -> Column:
    return F.struct(
        nav.alias("nav"), weight.alias("weight"), target_weight.alias("goal")
    )
