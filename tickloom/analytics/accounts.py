"""Risk and return reports for individual ledger accounts and the aggregate book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS
from tickloom.functions import performance
from tickloom.functions.numeric import EPSILON
from tickloom.functions.windows import ticker_window, expanding_window
from tickloom.operators.ledger import get_account_series
from tickloom.operators.metrics import with_drawdown
from tickloom.operators.series import (
    Series,
    running_last,
    running_count,
    running_min,
    running_sum,
)
from tickloom.operators.splits import SPLIT_KEY, rows_by_split
from tickloom.schemas import DAY_KEY

DRAWDOWN_TOLERANCE = 1e-9
"""Absolute tolerance for treating two drawdowns as equal."""


def walk_forward_metrics(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """Compare train and test metrics per split. The account is not reset between periods."""
    in_test = F.col("in_test")
    train_returns = F.when(~in_test, F.col("strategy_ret_1d"))
    test_returns = F.when(in_test, F.col("strategy_ret_1d"))
    return (
        rows_by_split(ledger, splits)
        .groupBy(*SPLIT_KEY)
        .agg(
            F.count_if(~in_test).alias("n_train"),
            F.count_if(in_test).alias("n_test"),
            performance.sharpe(train_returns).alias("train_sharpe"),
            performance.sharpe(test_returns).alias("test_sharpe"),
            performance.compound_return(test_returns).alias("test_return"),
        )
    )


def buy_and_hold_comparison(ledger: DataFrame) -> DataFrame:
    """Compare each account with a zero-cost buy-and-hold benchmark, excluding its first row."""
    strategy = F.col("strategy_ret_1d")
    benchmark = F.col("ret_1d")
    strategy_return = performance.compound_return(strategy)
    benchmark_return = performance.compound_return(benchmark)
    beta = F.try_divide(F.covar_samp(strategy, benchmark), F.var_samp(benchmark))
    return (
        with_drawdown(ledger)
        .filter(F.col("row_no") > 1)
        .groupBy("ticker")
        .agg(
            strategy_return.alias("strategy_return"),
            benchmark_return.alias("hold_return"),
            (strategy_return - benchmark_return).alias("excess_return"),
            performance.annual_vol(strategy - benchmark).alias("tracking_error"),
            F.when(F.stddev_samp(benchmark) >= EPSILON, beta).alias("beta"),
        )
    )


def period_returns(
    ledger: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Aggregate each account's return, turnover and costs by calendar period for each grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        with_drawdown(ledger)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.count("*").alias("n_rows"),
            performance.compound_return(F.col("strategy_ret_1d")).alias(
                "period_return"
            ),
            F.sum("turnover").alias("total_turnover"),
            performance.total_cost(F.col("trade_cost")).alias("total_cost"),
            performance.final_nav(F.col("nav"), F.col("row_no")).alias("end_nav"),
        )
    )


def drawdown_episodes(ledger: DataFrame) -> DataFrame:
    """Return one row per account and drawdown episode, with its trough and recovery dates."""
    accounts = get_account_series(ledger)
    in_drawdown = F.col("drawdown") < -DRAWDOWN_TOLERANCE
    was_in_drawdown = F.col("was_under")
    df = accounts.accumulate(
        with_drawdown(ledger), was_under=running_last(in_drawdown).before()
    )
    episode_start = F.when(in_drawdown & ~was_in_drawdown.eqNullSafe(True), 1)
    # Keep the recovery row as part of the episode it ends.
    df = accounts.accumulate(df, episode_no=running_sum(episode_start)).filter(
        in_drawdown | was_in_drawdown
    )
    episodes = get_account_series(df, by=("ticker", "episode_no"))
    df = episodes.accumulate(df, depth=running_min(F.col("drawdown")).overall())
    at_trough = in_drawdown & (F.col("drawdown") <= F.col("depth") + DRAWDOWN_TOLERANCE)
    return (
        df.groupBy("ticker", "episode_no")
        .agg(
            F.min("date").alias("start_date"),
            F.min(F.when(at_trough, F.col("date"))).alias("trough_date"),
            F.max(F.when(~in_drawdown.eqNullSafe(True), F.col("date"))).alias(
                "recovery_date"
            ),
            F.count_if(in_drawdown).alias("n_rows"),
            F.min("depth").alias("depth"),
        )
        .withColumn("episode_no", F.col("episode_no").cast("int"))
    )


def tail_risk(ledger: DataFrame, tail_percents: Sequence[int] = (1, 5)) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall per account.

    Losses are reported as positive values.
    """
    by_return_asc = Series(
        ("ticker",), ("strategy_ret_1d", *get_account_series(ledger).order)
    )
    ranked = by_return_asc.accumulate(
        by_return_asc.resplit(ledger),
        place=running_count(),
        places=running_count().overall(),
    )
    loss = 0.0 - F.col("strategy_ret_1d")
    return (
        ranked.withColumn("tail_percent", F.explode(F.lit(list(tail_percents))))
        .filter((F.col("place") - 1) * 100 < F.col("places") * F.col("tail_percent"))
        .groupBy("ticker", "tail_percent")
        .agg(
            F.count("*").alias("tail_rows"),
            F.min(loss).alias("value_at_risk"),
            F.greatest(F.avg(loss), F.min(loss)).alias("expected_shortfall"),
        )
    )


def book_daily(
    ledger: DataFrame, initial_capital: float = DEFAULTS.initial_capital
) -> DataFrame:
    """Aggregate all accounts into daily book totals. New capital is excluded from PnL.

    Summing NAV changes instead of NAVs carries each account forward over its missing days without
    generating rows for them. Only the aggregate, one row per date, goes through a single partition.
    """
    daily_navs = (
        with_drawdown(ledger)
        .groupBy(*DAY_KEY)
        .agg(
            performance.final_nav(F.col("nav"), F.col("row_no")).alias("nav"),
            F.sum("trade_cost").alias("cost"),
        )
        .withColumn("previous", F.lag("nav").over(ticker_window()))
    )
    daily_totals = daily_navs.groupBy("date").agg(
        F.count_if(F.col("previous").isNull()).alias("n_opened"),
        F.sum(F.col("nav") - F.coalesce("previous", F.lit(initial_capital))).alias(
            "pnl"
        ),
        F.sum("cost").alias("total_cost"),
    )
    cumulative_window = expanding_window(Window.orderBy("date"))
    nav_change = F.col("pnl") + initial_capital * F.col("n_opened")
    running_totals = {
        "n_accounts": F.sum("n_opened").over(cumulative_window),
        "total_nav": F.sum(nav_change).over(cumulative_window),
    }
    book_return = F.try_divide("pnl", F.col("total_nav") - F.col("pnl")).alias(
        "book_return"
    )
    return daily_totals.withColumns(running_totals).select(
        "date", "n_accounts", "n_opened", "total_nav", "pnl", book_return, "total_cost"
    )
