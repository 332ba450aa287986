"""Backtest of all tickers as one long-only, unleveraged portfolio with shared capital.

Weights are independent of capital, so ticker-level processing uses only windows by ticker and
aggregations by date. Only the result, one row per date, is processed in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions import accounting
from tickloom.functions.numeric import EPSILON
from tickloom.functions.windows import ticker_window, expanding_window
from tickloom.operators.ledger import with_rebalance_flag
from tickloom.runtime import broadcast_if_small, checkpointed
from tickloom.schemas import DAY_KEY


def portfolio_calendar(
    ledger: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Return each ledger date with the cumulative rebalance count ``before`` and ``after`` it."""
    dates = with_rebalance_flag(ledger.select("date").distinct(), config.rebalance_freq)
    count_after = F.count_if("is_rebalance").over(
        expanding_window(Window.orderBy("date"))
    )
    count_before = count_after - F.col("is_rebalance").cast("long")
    return checkpointed(
        dates.select("date", count_before.alias("before"), count_after.alias("after"))
    )


def portfolio_weights(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each ticker's ``weight`` after every rebalance, with that day's execution cost.

    Each listed ticker targets the latest weight of its standalone account. Targets are scaled down
    if they sum to more than 1. A position is closed at the first rebalance after its ticker's last
    date.
    """
    next_count_before = F.lead("before").over(ticker_window())
    rebalance_no = F.col("rebalance_no")
    rebalance_bounds = {
        "listed_until": F.coalesce(next_count_before, "after"),
        "latest_until": F.coalesce(next_count_before, F.col("after") + 1),
    }
    target_weight = F.when(
        rebalance_no <= F.col("listed_until"), F.col("position_weight")
    ).otherwise(0.0)
    targets = checkpointed(
        ledger.join(broadcast_if_small(calendar), "date")
        .withColumns(rebalance_bounds)
        .filter(F.col("latest_until") > F.col("before"))
        .withColumn(
            "rebalance_no", F.explode(F.sequence(F.col("before") + 1, "latest_until"))
        )
        .select(
            "ticker", "rebalance_no", target_weight.alias("wanted"), "exec_cost_bps"
        )
    )
    rebalances = calendar.filter(F.col("after") > F.col("before"))
    totals = (
        targets.groupBy("rebalance_no")
        .agg(F.sum("wanted").alias("total"))
        .join(
            rebalances.select("date", F.col("after").alias("rebalance_no")),
            "rebalance_no",
        )
    )
    weight = F.col("wanted") / F.greatest("total", F.lit(1.0))
    return targets.join(
        broadcast_if_small(checkpointed(totals)), "rebalance_no"
    ).select(*DAY_KEY, "rebalance_no", weight.alias("weight"), "exec_cost_bps")


def portfolio_ledger(
    ledger: DataFrame,
    calendar: DataFrame,
    weights: DataFrame,
    config: StrategyConfig = DEFAULTS,
) -> DataFrame:
    """Build the daily ledger: apply returns to opening weights, then rebalance and deduct costs."""
    weight = F.col("weight")
    opening_weights = weights.select(
        "ticker", F.col("rebalance_no").alias("before"), "weight"
    )
    gross_returns = (
        ledger.join(broadcast_if_small(calendar), "date")
        .join(opening_weights, ["ticker", "before"])
        .groupBy("date")
        .agg(F.sum(weight * F.col("ret_1d")).alias("earned"))
    )
    turnover = accounting.turnover(weight, F.lag(weight, 1, 0.0).over(ticker_window()))
    trades = (
        weights.withColumn("traded", turnover)
        .groupBy("date")
        .agg(
            F.count_if(weight > EPSILON).alias("n_holdings"),
            F.sum(weight).alias("gross_weight"),
            F.sum("traded").alias("turnover"),
            F.sum(
                accounting.trade_cost(1.0, F.col("traded"), F.col("exec_cost_bps"))
            ).alias("fee"),
        )
    )
    daily_totals = calendar.join(gross_returns, "date", "left").join(
        trades, "date", "left"
    )
    date_window = Window.orderBy("date")
    initial_capital = F.lit(config.initial_capital)
    growth_factor = 1.0 + F.zeroifnull("earned")
    fee_rate = F.zeroifnull("fee")
    nav = initial_capital * F.product(growth_factor * (1.0 - fee_rate)).over(
        expanding_window(date_window)
    )
    previous_nav = F.lag("nav").over(date_window)
    return daily_totals.withColumn("nav", nav).select(
        "date",
        *(
            F.coalesce(
                F.last(name, ignorenulls=True).over(expanding_window(date_window)),
                F.lit(0),
            ).alias(name)
            for name in ("n_holdings", "gross_weight")
        ),
        "nav",
        F.zeroifnull("turnover").alias("turnover"),
        (F.coalesce(previous_nav, initial_capital) * growth_factor * fee_rate).alias(
            "trade_cost"
        ),
        accounting.strategy_return(F.col("nav"), previous_nav).alias("strategy_ret_1d"),
    )
