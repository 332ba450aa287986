"""Statistical risk model based on principal component analysis (PCA) of all tickers' returns.

Each ticker is a vector with one entry per date. The factors are the leading eigenvectors of the sum
of those vectors' outer products, a date-by-date matrix. It is aggregated in one pass, and its size
depends on the number of dates, not the number of tickers: 5 MB for three years and 50 MB for ten.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.functions.sizing import VOLATILITY_FLOOR
from tickloom.runtime import checkpointed

N_FACTORS = 5

_TICKERS_PER_BATCH = 2_048
# Eigenvalues below this fraction of the largest are discarded as floating-point noise.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class FactorModel:
    """Factor values per date, and factor loadings and specific risk per ticker."""

    factors: DataFrame
    loadings: DataFrame


def fit_factor_model(
    panel: DataFrame, n_factors: int = N_FACTORS, min_rows: int = 60
) -> FactorModel:
    """Fit the model on tickers with at least ``min_rows`` rows and non-constant log returns.

    Each ticker's returns are centred, zero-filled on missing dates and scaled to unit norm. Each
    factor's sign is chosen so its loadings have a non-negative sum, and factors beyond the matrix
    rank are all zeros. ``specific_share`` is the unexplained fraction of a ticker's variance.
    """
    if n_factors < 1:
        raise InvalidConfig(f"a model needs at least one factor, not {n_factors}")
    daily_return = F.struct(F.unix_date("date").alias("day"), "logret_1d")
    histories = checkpointed(
        panel.groupBy("ticker").agg(
            F.collect_list(daily_return).alias("days"),
            F.avg("logret_1d").alias("mean"),
            F.stddev_samp("logret_1d").alias("daily_vol"),
        )
    )
    calendar = np.sort(
        histories.select(F.explode("days.day")).distinct().toArrow()[0].to_numpy()
    )
    has_variance = F.nanvl("daily_vol", F.lit(0.0)) > VOLATILITY_FLOOR
    eligible = histories.filter((F.size("days") >= min_rows) & has_variance)
    factors = _leading_factors(_second_moments(eligible, calendar), n_factors)
    factor_ids = range(1, n_factors + 1)
    value_columns = [
        "daily_vol",
        *(f"loading_{i}" for i in factor_ids),
        "specific_share",
    ]

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, vectors in _unit_vectors(batches, calendar):
            loadings = factors @ vectors.T
            specific_share = np.maximum(1 - (loadings**2).sum(axis=0), 0)
            columns = [chunk["ticker"], chunk["daily_vol"], *loadings, specific_share]
            yield pa.record_batch(columns, ["ticker", *value_columns])

    factor_data = {"date": pa.array(calendar, pa.date32())}
    factor_data |= {
        f"factor_{i}": factor for i, factor in zip(factor_ids, factors, strict=True)
    }
    value_schema = ", ".join(f"{name} double" for name in value_columns)
    return FactorModel(
        panel.sparkSession.createDataFrame(pa.table(factor_data)),
        eligible.mapInArrow(compute_loadings, f"ticker string, {value_schema}"),
    )


def _unit_vectors(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _TICKERS_PER_BATCH):
            chunk = batch.slice(start, _TICKERS_PER_BATCH)
            days, returns = (
                field.to_numpy() for field in chunk["days"].flatten().flatten()
            )
            row_idx = chunk["days"].value_parent_indices().to_numpy()
            vectors = np.zeros((len(chunk), len(calendar)))
            centred = returns - chunk["mean"].to_numpy()[row_idx]
            vectors[row_idx, np.searchsorted(calendar, days)] = centred
            yield chunk, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _second_moments(histories: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Return the lower triangle of the summed outer products, plus a row with the vector sum."""
    size = len(calendar) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((size, size))
        for _, vectors in _unit_vectors(batches, calendar):
            augmented = np.column_stack([vectors, np.ones(len(vectors))])
            moments += augmented.T @ augmented
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": cells, "value": moments.ravel()[cells]})

    # Each partition emits a full matrix, so coalesce to one per core to minimize shuffle size.
    coalesced = histories.coalesce(
        histories.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = coalesced.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros(size * size)
    moments[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return moments.reshape(size, size)


def _leading_factors(moments: np.ndarray, n_factors: int) -> np.ndarray:
    """Return the leading eigenvectors, one per row, zero-padded to ``n_factors`` rows."""
    eigvals, eigvecs = np.linalg.eigh(moments[:-1, :-1], UPLO="L")
    leading = eigvecs.T[eigvals > _RANK_TOLERANCE * eigvals.max(initial=0)][::-1][
        :n_factors
    ]
    factors = np.zeros((n_factors, len(eigvals)))
    factors[: len(leading)] = np.where(
        leading @ moments[-1, :-1, None] < 0, -leading, leading
    )
    return factors
