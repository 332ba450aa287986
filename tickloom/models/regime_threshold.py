"""Fit the volatility threshold that separates the two regimes across the full ticker universe."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import DEFAULTS
from tickloom.functions.sizing import VOLATILITY_FLOOR
from tickloom.runtime import cached

_HISTORY_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "n_calm": pa.int64(),
        "n_volatile": pa.int64(),
        "calm_vol": pa.float64(),
        "volatile_vol": pa.float64(),
        "threshold": pa.float64(),
    }
)


def fit_regime_threshold(
    panel: DataFrame,
    initial_threshold: float = DEFAULTS.vol_regime_threshold,
    tolerance: float = 1e-5,
    max_iterations: int = 30,
) -> DataFrame:
    """Run k-means (k=2) on log volatility and return one row per iteration, the final fit last.

    Each iteration is one aggregation over a single cached column.
    """
    volatility = F.col("vol_21d")
    threshold, history = initial_threshold, []
    with cached(
        panel.select(volatility).filter(volatility > VOLATILITY_FLOOR)
    ) as vol_df:
        for iteration in range(1, max_iterations + 1):
            clusters = {
                "calm": volatility <= threshold,
                "volatile": volatility > threshold,
            }
            log_vols = {
                name: F.when(cond, F.log(volatility)) for name, cond in clusters.items()
            }
            stats = vol_df.agg(
                *(
                    F.count(values).alias(f"n_{name}")
                    for name, values in log_vols.items()
                ),
                *(
                    F.exp(F.avg(values)).alias(f"{name}_vol")
                    for name, values in log_vols.items()
                ),
            ).first()
            previous_threshold = threshold
            if stats.n_calm and stats.n_volatile:
                threshold = math.sqrt(stats.calm_vol * stats.volatile_vol)
            history.append(
                {"round_no": iteration, **stats.asDict(), "threshold": threshold}
            )
            if abs(threshold - previous_threshold) < tolerance:
                break
    return panel.sparkSession.createDataFrame(
        pa.Table.from_pylist(history, _HISTORY_SCHEMA)
    )
