"""The trade blotter and orders for the next rebalance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions.accounting import trade_cost
from tickloom.functions.calendar import next_rebalance_day
from tickloom.functions.numeric import clip
from tickloom.functions.windows import ticker_window
from tickloom.runtime import checkpointed
from tickloom.schemas import DAY_KEY

WEIGHT_NOISE = 1e-9
"""Weights that differ by less than this tolerance are treated as equal."""


def latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each ticker."""
    with_next_date = df.withColumn("_next_date", F.lead("date").over(ticker_window()))
    return with_next_date.filter(F.col("_next_date").isNull()).drop("_next_date")


def trade_blotter(ledger: DataFrame) -> DataFrame:
    """Return one row per trade, with its notional, shares and fraction of ``adv_dollars_20d``."""
    weight = F.col("position_weight")
    side = F.when(
        weight > F.lag(weight, 1, 0.0).over(ticker_window()), "buy"
    ).otherwise("sell")
    notional = F.col("turnover") * (F.col("nav") + F.col("trade_cost"))
    return (
        ledger.withColumn("side", side)
        .filter(F.col("turnover") > WEIGHT_NOISE)
        .select(
            *DAY_KEY,
            "side",
            "turnover",
            notional.alias("notional"),
            (notional / F.col("close")).alias("shares"),
            "trade_cost",
            F.try_divide(notional, "adv_dollars_20d").alias("adv_share"),
            (F.abs(weight - F.col("target_weight_raw")) > WEIGHT_NOISE).alias("capped"),
        )
    )


def next_rebalance_orders(
    ledger: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Compute each account's next rebalance order from its latest ledger row.

    An order is flagged ``is_stale`` if another ticker has more recent data.
    """
    state_columns = ["nav", "position_weight", "target_weight_raw"]
    accounts = checkpointed(
        latest_rows(ledger).select(*DAY_KEY, *state_columns, "exec_cost_bps")
    )
    latest_date = accounts.agg(F.max("date")).scalar()
    uncapped_change = F.col("target_weight_raw") - F.col("position_weight")
    weight_change = clip(uncapped_change, -config.max_turnover, config.max_turnover)
    return accounts.select(
        "ticker",
        F.col("date").alias("as_of"),
        next_rebalance_day(F.col("date"), config.rebalance_freq).alias(
            "next_rebalance"
        ),
        *state_columns,
        weight_change.alias("weight_change"),
        (weight_change * F.col("nav")).alias("order_notional"),
        trade_cost(F.abs("nav"), F.abs(weight_change), F.col("exec_cost_bps")).alias(
            "expected_cost"
        ),
        (F.col("date") < latest_date).alias("is_stale"),
    )
