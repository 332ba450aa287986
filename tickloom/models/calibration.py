"""Calibrate ``vol_target`` per ticker so that its account reaches a desired realized volatility.

The sigmoid, the turnover cap and the no-leverage constraint all keep realized volatility below the
target. Each pass backtests several trial targets per unresolved ticker as separate accounts, and
the next pass searches between the two trials that bracket the desired volatility.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.errors import NotConverged
from tickloom.functions import performance
from tickloom.operators.ledger import position_ledger
from tickloom.operators.portfolio import size_positions
from tickloom.operators.signals import VOLATILITY, with_volatility
from tickloom.operators.validation import LEDGER_INPUT_COLUMNS
from tickloom.runtime import checkpointed, spread
from tickloom.schemas import DAY_KEY

_INITIAL_TRIALS = 9


def vol_target_calibration(
    alphas: DataFrame,
    wanted_vol: float = 0.10,
    search_range: tuple[float, float] = (0.01, 1.0),
    tolerance: float = 1e-4,
    config: StrategyConfig = DEFAULTS,
    max_passes: int = 30,
) -> DataFrame:
    """Return one row per ticker with the calibrated target and its realized annual volatility.

    ``status`` is ``unreachable`` if even the highest target falls short of ``wanted_vol``,
    ``too_volatile`` if even the lowest overshoots it, and otherwise ``solved``.

    Raises:
        NotConverged: if a ticker is still not within ``tolerance`` after ``max_passes``.
    """
    required_columns = [
        *DAY_KEY,
        "ret_1d",
        "alpha_combined",
        "adv_dollars_20d",
        VOLATILITY,
    ]
    histories = checkpointed(with_volatility(alphas).select(*required_columns))
    grid = {
        *np.geomspace(*search_range, _INITIAL_TRIALS).tolist(),
        float(config.vol_target),
    }
    grid_results = _evaluate_targets(
        histories.withColumn("trials", F.lit(sorted(grid))), config
    )
    default_trial = F.filter(
        "tried", lambda trial: trial["vol_target"] == config.vol_target
    )[0]
    searches = grid_results.select(
        "ticker",
        default_trial["achieved_vol"].alias("default_vol"),
        F.filter(
            "tried", lambda trial: trial["vol_target"].between(*search_range)
        ).alias("tried"),
    )
    completed = []
    for _ in range(max_passes):
        searches = checkpointed(
            searches.withColumn("outcome", _search_outcome(wanted_vol, tolerance))
        )
        completed.append(searches.dropna(subset="outcome"))
        pending = searches.filter(F.col("outcome").isNull())
        if pending.isEmpty():
            outcomes = reduce(DataFrame.union, completed)
            return outcomes.select(
                "ticker", "default_vol", "outcome.status", "outcome.trial.*"
            )
        brackets = pending.select(
            "ticker", "default_vol", _bracket(wanted_vol).alias("bracket")
        )
        trials = brackets.select("ticker", _next_trials(wanted_vol).alias("trials"))
        results = _evaluate_targets(histories.join(trials, "ticker"), config).join(
            brackets, "ticker"
        )
        merged_trials = F.sort_array(F.concat("bracket", "tried")).alias("tried")
        searches = results.select("ticker", "default_vol", merged_trials)
    raise NotConverged(f"no volatility target comes within {tolerance} of {wanted_vol}")


def _evaluate_targets(histories: DataFrame, config: StrategyConfig) -> DataFrame:
    """Backtest each ticker's ``trials`` and collect the results in ``tried``, sorted by target."""
    variants = spread(histories, "ticker").withColumn("vol_target", F.explode("trials"))
    targets = size_positions(variants, config.varying("vol_target"))
    account_key = ("ticker", "vol_target")
    ledgers = position_ledger(
        targets.select(*account_key, "date", *LEDGER_INPUT_COLUMNS), config, account_key
    )
    return (
        ledgers.groupBy(*account_key)
        .agg(performance.annual_vol(F.col("strategy_ret_1d")).alias("achieved_vol"))
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct("vol_target", "achieved_vol"))).alias(
                "tried"
            )
        )
    )


def _search_outcome(wanted_vol: float, tolerance: float) -> Column:
    """Return the final ``status`` and ``trial`` of a search, or null if it is still pending."""

    def build_outcome(status: str, trial: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), trial.alias("trial"))

    lowest = F.element_at("tried", 1)
    highest = F.element_at("tried", -1)
    matches = F.filter(
        "tried", lambda trial: F.abs(trial["achieved_vol"] - wanted_vol) <= tolerance
    )
    is_reachable = F.coalesce(highest["achieved_vol"] >= wanted_vol, F.lit(False))
    return (
        F.when(~is_reachable, build_outcome("unreachable", highest))
        .when(
            lowest["achieved_vol"] > wanted_vol, build_outcome("too_volatile", lowest)
        )
        .when(F.size(matches) > 0, build_outcome("solved", F.get(matches, 0)))
    )


def _bracket(wanted_vol: float) -> Column:
    """Return the pair of adjacent trials ending with the first that exceeds ``wanted_vol``."""
    is_above = F.transform("tried", lambda trial: trial["achieved_vol"] > wanted_vol)
    return F.slice("tried", F.array_position(is_above, True).cast("int") - 1, 2)


def _next_trials(wanted_vol: float) -> Column:
    """Return the interpolated target, one on either side, and the midpoint to ensure progress."""
    targets = F.col("bracket.vol_target")
    achieved = F.col("bracket.achieved_vol")
    estimate = (wanted_vol - achieved[0]) / (achieved[1] - achieved[0])
    fractions = F.array(0.8 * estimate, estimate, 0.8 * estimate + 0.2, F.lit(0.5))
    width = targets[1] - targets[0]
    return F.array_distinct(
        F.transform(fractions, lambda fraction: targets[0] + fraction * width)
    )
