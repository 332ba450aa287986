"""A two-state hidden Markov model of daily returns, shared by all tickers.

Baum-Welch needs only sufficient statistics summed over sequences. They are computed per partition
and aggregated by Spark, so each iteration collects just eight values to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tickloom.runtime import checkpointed
from tickloom.sources.formats import json_scan

MIN_DEVIATION = 1e-4

_SEQUENCES_PER_BATCH = 1_024
_DOUBLE_ARRAY = ArrayType(DoubleType())
_MODEL_SCHEMA = (
    StructType()
    .add("deviations", _DOUBLE_ARRAY)
    .add("transitions", ArrayType(_DOUBLE_ARRAY))
)


@dataclass(frozen=True, eq=False)
class RegimeModel:
    """Zero-mean Gaussian HMM with states 0 (calm) and 1 (volatile) and a uniform initial prior."""

    deviations: np.ndarray
    transitions: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as JSON. ``path`` must not already exist."""
        columns = [
            F.lit(getattr(self, name).tolist()).alias(name)
            for name in _MODEL_SCHEMA.names
        ]
        spark.range(1, numPartitions=1).select(*columns).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            *(
                np.array(values)
                for values in json_scan(spark, path, _MODEL_SCHEMA).first()
            )
        )

    def filtered(self, returns: np.ndarray) -> np.ndarray:
        """Return forward-filtered state probabilities with shape (day, state, sequence)."""
        deviations = self.deviations[:, None]
        log_density = -0.5 * (returns[:, None, :] / deviations) ** 2 - np.log(
            deviations
        )
        state_probs = np.empty_like(log_density)
        prior = np.full(log_density.shape[1:], 0.5)
        with np.errstate(divide="ignore"):
            for day, log_likelihood in enumerate(log_density):
                # Subtract the maximum so that an extreme return cannot underflow both states.
                log_joint = np.log(prior) + log_likelihood
                weights = np.exp(log_joint - log_joint.max(axis=0))
                state_probs[day] = weights / weights.sum(axis=0)
                prior = self.transitions.T @ state_probs[day]
        return state_probs

    def evidence(self, returns: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Compute the expected sufficient statistics (E-step).

        Rows 0 and 1 hold transition counts from each state, row 2 the days spent in each state,
        and row 3 the sum of squared returns in each state.
        """
        state_probs = self.filtered(returns)
        transition_counts = np.zeros((2, 2))
        for day in range(len(returns) - 2, -1, -1):
            joint = state_probs[day][:, None, :] * self.transitions[:, :, None]
            joint *= state_probs[day + 1] / np.maximum(
                joint.sum(axis=0), np.finfo(float).tiny
            )
            transition_counts += joint @ mask[day + 1]
            state_probs[day] = np.where(
                mask[day + 1], joint.sum(axis=1), state_probs[day]
            )
        occupancy = np.einsum("tsn,tn->s", state_probs, mask)
        return np.vstack(
            [
                transition_counts,
                occupancy,
                np.einsum("tsn,tn->s", state_probs, returns**2),
            ]
        )

    def refitted(self, stats: np.ndarray) -> Self:
        """Re-estimate the model from ``stats`` (M-step). Parameters with no data are unchanged."""
        counts = stats[:2]
        occupancy = stats[2]
        sum_squares = stats[3]
        row_sums = counts.sum(axis=1, keepdims=True)
        transitions = np.divide(
            counts, row_sums, out=self.transitions.copy(), where=row_sums > 0
        )
        variances = np.divide(
            sum_squares, occupancy, out=self.deviations**2, where=occupancy > 0
        )
        return type(self)(np.maximum(np.sqrt(variances), MIN_DEVIATION), transitions)


INITIAL_MODEL = RegimeModel(
    np.array([0.01, 0.03]), np.array([[0.95, 0.05], [0.05, 0.95]])
)


def return_sequences(panel: DataFrame) -> DataFrame:
    """Return one row per ticker, with its ``dates`` and log ``returns`` in date order."""
    days = F.sort_array(F.collect_list(F.struct("date", "logret_1d"))).alias("days")
    columns = [
        F.col("days.date").alias("dates"),
        F.col("days.logret_1d").alias("returns"),
    ]
    return panel.groupBy("ticker").agg(days).select("ticker", *columns)


def fit_regime_model(
    sequences: DataFrame, iterations: int = 5, model: RegimeModel = INITIAL_MODEL
) -> RegimeModel:
    """Run Baum-Welch iterations jointly over all sequences, starting from ``model``."""
    for _ in range(iterations):
        model = model.refitted(_aggregate_sufficient_stats(sequences, model))
    return model


def regime_probabilities(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Compute each day's volatile-state probability using only that day's and earlier returns."""

    @F.arrow_udf(_DOUBLE_ARRAY)
    def volatile_probability(column: pa.Array) -> pa.Array:
        probs = [
            model.filtered(returns)[:, 1].T[mask.T]
            for returns, mask in _iter_padded_batches(column)
        ]
        offsets = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.concatenate(probs)
        )

    calm, volatile = model.deviations.tolist()
    daily_probs = F.arrays_zip(F.col("dates").alias("date"), "volatile_probability")
    return (
        sequences.withColumn("volatile_probability", volatile_probability("returns"))
        .select("ticker", F.inline_outer(daily_probs))
        .withColumn(
            "expected_vol", calm + (volatile - calm) * F.col("volatile_probability")
        )
    )


def hidden_regime_model(panel: DataFrame, model_path: str) -> DataFrame:
    """Fit the model to the panel, save it at ``model_path``, and score every row with it."""
    sequences = checkpointed(return_sequences(panel))
    model = fit_regime_model(sequences)
    model.save(panel.sparkSession, model_path)
    return regime_probabilities(sequences, model)


def _aggregate_sufficient_stats(sequences: DataFrame, model: RegimeModel) -> np.ndarray:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for returns, mask in _iter_padded_batches(batch["returns"]):
                yield pa.record_batch({"sums": [model.evidence(returns, mask).ravel()]})

    partial_sums = sequences.select("returns").mapInArrow(
        compute_stats, "sums array<double>"
    )
    totals = partial_sums.agg(
        *(F.zeroifnull(F.sum(F.col("sums")[i])) for i in range(8))
    )
    return np.reshape(totals.first(), (4, 2))


def _iter_padded_batches(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield zero-padded batches with shape (day, sequence), each with a mask of observed days."""
    for start in range(0, len(column), _SEQUENCES_PER_BATCH):
        chunk = column.slice(start, _SEQUENCES_PER_BATCH)
        lengths = chunk.value_lengths().to_numpy()
        mask = np.arange(lengths.max())[:, None] < lengths
        returns = np.zeros(mask.shape)
        returns.T[mask.T] = chunk.flatten().to_numpy()
        yield returns, mask
