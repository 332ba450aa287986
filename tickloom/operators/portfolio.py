"""Position sizing: each account's target weight and execution cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS, Settings, StrategyConfig
from tickloom.functions import sizing
from tickloom.functions.numeric import annualised
from tickloom.operators.signals import VOLATILITY, with_volatility
from tickloom.schemas import DAY_KEY

_SIZING_STEP_COLUMNS = ["annual_vol", "base_weight", "vol_scale"]


def size_positions(alphas: DataFrame, config: Settings = DEFAULTS) -> DataFrame:
    """Add the target weight, execution cost and all intermediate sizing columns."""
    volatility = F.col(VOLATILITY)
    sizing_cols = {
        "liquidity_ok": sizing.liquidity_flag(
            F.col("adv_dollars_20d"), config.min_adv_dollars
        ),
        "annual_vol": annualised(volatility),
        "base_weight": sizing.sigmoid_weight(
            F.col("alpha_combined"), config.max_position
        ),
        "vol_scale": sizing.vol_target_scale(volatility, config.vol_target),
    }
    weight = sizing.target_weight(
        F.col("base_weight"), F.col("vol_scale"), F.col("liquidity_ok")
    )
    stress_params = config.stress_slip_bps, config.stress_volatility
    cost = sizing.execution_cost(
        volatility, config.base_cost_bps, config.slip_bps, *stress_params
    )
    sized_df = with_volatility(alphas).withColumns(sizing_cols)
    return sized_df.withColumns({"target_weight_raw": weight, "exec_cost_bps": cost})


def compute_portfolio_targets(
    alphas: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Add the non-null columns ``liquidity_ok``, ``target_weight_raw`` and ``exec_cost_bps``.

    The turnover cap is applied by the ledger, which controls how fast a target is approached.
    """
    return size_positions(alphas, config).drop(VOLATILITY, *_SIZING_STEP_COLUMNS)


def build_sizing_breakdown(
    alphas: DataFrame, config: StrategyConfig = DEFAULTS
) -> DataFrame:
    """Break down each target into its signal weight and the first constraint that reduced it."""
    limited_by = (
        F.when(F.col("liquidity_ok") == 0, "liquidity")
        .when(F.col("annual_vol") <= sizing.VOLATILITY_FLOOR, "no_volatility")
        .when(F.col("vol_scale") < 1, "vol_target")
        .otherwise("none")
    )
    sized_df = size_positions(alphas, config)
    return sized_df.select(
        *DAY_KEY,
        *_SIZING_STEP_COLUMNS,
        "target_weight_raw",
        limited_by.alias("limited_by")
    )
