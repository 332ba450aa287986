"""Bootstrap confidence intervals for account Sharpe ratios."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import performance
from tickloom.operators.ledger import get_account_series
from tickloom.operators.series import running_count
from tickloom.runtime import checkpointed, spread

_MOMENTS_SCHEMA = "array<struct<draws: long, mean: double, squares: double>>"
_MAX_DRAWS_IN_MEMORY = 100_000


def sharpe_confidence_interval(
    ledger: DataFrame,
    confidence: float = 0.9,
    n_resamples: int = 1_000,
    min_rows: int = 60,
    seed: int = 0,
    block_rows: int = 10_000,
) -> DataFrame:
    """Compute a deterministic bootstrap confidence interval for each account's Sharpe ratio.

    Each resample draws as many returns as the account has, with replacement, from its full history.
    Draws are randomly allocated to blocks of ``block_rows`` returns, aggregated per block, and the
    resulting moments are merged. No task holds more than a block, and the method is the same for
    any history length.
    """

    def compute_moments(
        returns: pa.Array, seeds: pa.Array, block_ids: pa.Array, n_rows: pa.Array
    ) -> pa.Array:
        results = []
        block_metadata = zip(
            seeds.to_numpy().view(np.uint64), block_ids.to_pylist(), n_rows.to_pylist()
        )
        for block_returns, (base_seed, block_id, row_count) in zip(
            returns, block_metadata, strict=True
        ):
            draws = _draws_in_block(
                base_seed, block_id, row_count, block_rows, n_resamples
            )
            rng = np.random.default_rng([base_seed, block_id])
            results.append(
                _resampled_moments(block_returns.values.to_numpy(), draws, rng)
            )
        offsets = pa.array(n_resamples * np.arange(len(results) + 1), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(results))

    counts = {"row_no": running_count(), "n_rows": running_count().overall()}
    blocks = (
        get_account_series(ledger)
        .accumulate(ledger, **counts)
        .filter(F.col("n_rows") >= min_rows)
        .groupBy(
            "ticker",
            "n_rows",
            F.floor((F.col("row_no") - 1) / block_rows).alias("block"),
        )
        .agg(F.sort_array(F.collect_list("strategy_ret_1d")).alias("returns"))
    )
    blocks = checkpointed(spread(blocks, "ticker", "block"))
    account_seed = F.xxhash64("ticker", F.lit(seed))
    moments = F.arrow_udf(compute_moments, _MOMENTS_SCHEMA)(
        "returns", account_seed, "block", "n_rows"
    )
    block_moments = blocks.select(
        "ticker", "n_rows", F.posexplode(moments).alias("resample", "own")
    )
    quantiles = {
        "sharpe_low": (1 - confidence) / 2,
        "sharpe_high": (1 + confidence) / 2,
    }
    bounds = (
        _sharpes_from_block_moments(block_moments)
        .groupBy("ticker")
        .agg(
            *(
                F.percentile("sharpe", quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
    return (
        blocks.select("ticker", "n_rows", F.explode("returns").alias("ret"))
        .groupBy("ticker", "n_rows")
        .agg(performance.sharpe(F.col("ret")).alias("sharpe"))
        .join(bounds, "ticker")
    )


def _sharpes_from_block_moments(block_moments: DataFrame) -> DataFrame:
    """Compute each resample's Sharpe ratio by merging its per-block moments."""
    keys = ["ticker", "resample", "n_rows"]
    draws = F.col("own.draws")
    mean = F.col("own.mean")
    overall_mean = F.sum(draws / F.col("n_rows") * mean).over(Window.partitionBy(*keys))
    sum_sq_dev = F.sum(F.col("own.squares") + draws * (mean - F.col("overall")) ** 2)
    stddev = F.sqrt(F.try_divide(sum_sq_dev, F.col("n_rows") - 1))
    sharpe = performance.sharpe_of(F.first("overall"), stddev).alias("sharpe")
    return block_moments.withColumn("overall", overall_mean).groupBy(*keys).agg(sharpe)


def _draws_in_block(
    seed: int, block_id: int, n_rows: int, block_rows: int, n_resamples: int
) -> np.ndarray:
    """Return one block's multinomial draw count for each resample.

    The block range is repeatedly bisected, and a binomial splits the draws between the halves. Each
    split is seeded only by ``seed`` and the range, so all blocks agree on it without coordination.
    """
    start = 0
    stop = math.ceil(n_rows / block_rows)
    draws = np.full(n_resamples, n_rows)
    while stop - start > 1:
        middle = (start + stop) // 2
        range_rows = min(stop * block_rows, n_rows) - start * block_rows
        left_probability = (middle - start) * block_rows / range_rows
        left_draws = np.random.default_rng([seed, start, stop]).binomial(
            draws, left_probability
        )
        if block_id < middle:
            stop, draws = middle, left_draws
        else:
            start, draws = middle, draws - left_draws
    return draws


def _resampled_moments(
    returns: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> pa.StructArray:
    """Sample from a block and return each resample's count, mean and sum of squared deviations."""
    means, sum_sq_dev = np.empty((2, len(draws)))
    batch_size = max(1, _MAX_DRAWS_IN_MEMORY // len(returns))
    for start in range(0, len(draws), batch_size):
        batch = slice(start, start + batch_size)
        mask = np.arange(draws[batch].max()) < draws[batch, None]
        samples = rng.choice(returns, mask.shape)
        means[batch] = samples.sum(axis=1, where=mask) / np.maximum(draws[batch], 1)
        sum_sq_dev[batch] = np.square(samples - means[batch, None]).sum(
            axis=1, where=mask
        )
    return pa.StructArray.from_arrays(
        [draws, means, sum_sq_dev], ["draws", "mean", "squares"]
    )
