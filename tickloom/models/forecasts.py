"""Models that predict the five-day forward return from the three signals.

A row's label is only known five rows later. To avoid look-ahead bias, a row is used for training
only if its label date also falls in the training period. The linear models need only a Gram
matrix, which Spark aggregates in one pass.
"""

import datetime
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import label_date
from tickloom.functions.numeric import clip, correlation
from tickloom.functions.signals import (
    DEFAULT_REGIME_WEIGHTS,
    RegimeWeights,
    gated_parts,
)
from tickloom.operators.splits import SPLIT_KEY, rows_by_split
from tickloom.runtime import checkpointed, collect_at_most
from tickloom.schemas import DAY_KEY, SIGNALS

LABEL = "fwd_ret_5d"

RIDGE_PENALTY = 1.0
"""L2 regularization strength for the slopes, relative to the sum of squared errors."""

_PROBABILITY_MARGIN = 1e-9
_N_TERMS = 2 + len(SIGNALS)
_FIT_COLUMNS = [
    "intercept",
    "trend_slope",
    "reversion_slope",
    "sentiment_slope",
    "test_rmse",
]
_WEIGHT_COLUMNS = ["trend_weight", "reversion_weight", "sentiment_weight"]


def walk_forward_return_model(alphas: DataFrame, splits: DataFrame) -> DataFrame:
    """Fit a ridge regression per ticker and split, and compute its RMSE on the test period."""
    is_valid = F.col("alpha_combined").isNotNull() & F.col(LABEL).isNotNull()
    role = F.when(F.col("in_test"), "test").when(
        F.col("label_date") <= F.col("train_end"), "train"
    )
    gram_matrices = (
        rows_by_split(alphas.withColumn("label_date", label_date()), splits)
        .groupBy(*SPLIT_KEY, F.when(is_valid, role).alias("role"))
        .agg(_gram_matrix().alias("products"))
    )
    zero_gram = F.array_repeat(F.lit(0.0), _N_TERMS**2)
    period_grams = [
        F.coalesce(
            F.max(F.when(F.col("role") == name, F.col("products"))), zero_gram
        ).alias(name)
        for name in ("train", "test")
    ]
    fit_udf = F.arrow_udf(
        _fit_and_evaluate, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    return (
        gram_matrices.groupBy(*SPLIT_KEY)
        .agg(*period_grams)
        .withColumn("fit", fit_udf("train", "test"))
        .select(
            *SPLIT_KEY,
            F.col("train")[0].cast("long").alias("n_train"),
            F.col("test")[0].cast("long").alias("n_test"),
            "fit.*",
        )
    )


def fit_gate(alphas: DataFrame, test_from: datetime.date) -> RegimeWeights:
    """Fit regime weights on labels known before ``test_from``, for use in a run's configuration.

    Regimes with no training rows or no positive slope are omitted.
    """
    is_label_known = F.col(LABEL).isNotNull() & (F.col("label_date") < test_from)
    return _fit_regime_weights(_filter_valid_rows(alphas).filter(is_label_known))


def learned_gate_weights(alphas: DataFrame, test_from: datetime.date) -> DataFrame:
    """Learn each regime's non-negative blend from all tickers, and test it against the gate."""
    df = checkpointed(_filter_valid_rows(alphas).filter(F.col(LABEL).isNotNull()))
    in_training = F.col("label_date") < test_from
    in_test = F.col("date") >= test_from
    learned_weights = dict.fromkeys(
        DEFAULT_REGIME_WEIGHTS, [None] * len(SIGNALS)
    ) | _fit_regime_weights(df.filter(in_training))

    regime = F.col("regime")
    test_label = F.when(in_test, F.col(LABEL))
    weights = gated_parts(regime, [F.lit(1.0)] * len(SIGNALS), learned_weights)
    learned_alpha = sum(
        gated_parts(regime, [F.col(name) for name in SIGNALS], learned_weights)
    )
    return (
        df.groupBy("regime")
        .agg(
            F.count_if(in_training).alias("n_train"),
            F.count_if(in_test).alias("n_test"),
            *(
                weight.alias(name)
                for weight, name in zip(weights, _WEIGHT_COLUMNS, strict=True)
            ),
            correlation(F.when(in_test, learned_alpha), test_label).alias(
                "learned_corr"
            ),
            correlation(F.when(in_test, F.col("alpha_combined")), test_label).alias(
                "default_corr"
            ),
        )
        .filter(F.col("n_train") > 0)
    )


def fit_direction_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``went_up`` on the signals.

    Return an empty pipeline unless both classes are present.
    """
    if train_df.select("went_up").distinct().count() < 2:
        return PipelineModel([])
    assembler = VectorAssembler(inputCols=SIGNALS, outputCol="features")
    # Light regularization keeps the coefficients finite when the classes are perfectly separable.
    regression = LogisticRegression(regParam=1e-6)
    labelled = train_df.withColumn("label", F.col("went_up").cast("double"))
    return Pipeline(stages=[assembler, regression]).fit(labelled)


def with_up_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``up_probability``, strictly between 0 and 1, or 0.5 for an empty model."""
    if not model.stages:
        return df.withColumn("up_probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = clip(probability, _PROBABILITY_MARGIN, 1 - _PROBABILITY_MARGIN)
    return model.transform(df).select(*df.columns, clipped.alias("up_probability"))


def return_direction_model(
    alphas: DataFrame, test_from: datetime.date, model_path: str
) -> DataFrame:
    """Train a classifier for positive forward returns, save it, and score the test period."""
    df = checkpointed(
        _filter_valid_rows(alphas).withColumn("went_up", F.col(LABEL) > 0)
    )
    model = fit_direction_model(df.filter(F.col("label_date") < test_from))
    model.save(model_path)
    scored = with_up_probability(df.filter(F.col("date") >= test_from), model)
    return scored.select(*DAY_KEY, "went_up", "up_probability")


def _filter_valid_rows(alphas: DataFrame) -> DataFrame:
    columns = [*DAY_KEY, *SIGNALS, "regime", "alpha_combined", LABEL]
    df = alphas.select(*columns, label_date().alias("label_date"))
    return df.filter(F.col("alpha_combined").isNotNull())


def _fit_regime_weights(train_df: DataFrame) -> RegimeWeights:
    regime_weights = {}
    gram_matrices = train_df.groupBy("regime").agg(_gram_matrix())
    for regime, gram in collect_at_most(
        gram_matrices, len(DEFAULT_REGIME_WEIGHTS), "regimes"
    ):
        slopes = _fit_non_negative_slopes(np.reshape(gram, (_N_TERMS, _N_TERMS)))
        if slopes.any():
            regime_weights[regime] = (slopes / slopes.sum()).tolist()
    return regime_weights


def _gram_matrix() -> Column:
    """Return an aggregate expression for the flattened Gram matrix of (1, signals, label)."""
    terms = [F.lit(1.0), *(F.col(name) for name in (*SIGNALS, LABEL))]
    return F.array(*(F.sum(left * right) for left in terms for right in terms))


def _solve_ridge(gram: np.ndarray, term_indices: Sequence[int]) -> np.ndarray:
    """Fit ridge on ``term_indices``; return weights mapping (1, signals, label) to the residual."""
    penalty = np.diag([RIDGE_PENALTY if index else 0.0 for index in term_indices])
    normal_matrix = gram[..., term_indices, :][..., term_indices] + penalty
    weights = np.zeros(gram.shape[:-1])
    weights[..., term_indices] = np.linalg.solve(
        normal_matrix, gram[..., term_indices, -1:]
    )[..., 0]
    weights[..., -1] = -1.0
    return weights


def _squared_error(weights: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.maximum(np.einsum("...i,...ij,...j->...", weights, gram, weights), 0.0)


def _fit_and_evaluate(train: pa.Array, test: pa.Array) -> pa.Array:
    train, test = (
        np.array(grams.flatten()).reshape(-1, _N_TERMS, _N_TERMS)
        for grams in (train, test)
    )
    is_train_empty = train[:, 0, 0] == 0
    n_test = test[:, 0, 0]
    train[is_train_empty, 0, 0] = 1.0
    weights = _solve_ridge(train, list(range(_N_TERMS - 1)))
    rmse = np.sqrt(_squared_error(weights, test) / np.maximum(n_test, 1))
    columns = [pa.array(column, mask=is_train_empty) for column in weights.T[:-1]]
    columns.append(pa.array(rmse, mask=is_train_empty | (n_test == 0)))
    return pa.StructArray.from_arrays(columns, _FIT_COLUMNS)


def _fit_non_negative_slopes(gram: np.ndarray) -> np.ndarray:
    """Solve non-negative ridge regression by exhaustive search over signal subsets.

    The constrained optimum equals the unconstrained fit on some subset of the signals.
    """
    indices = range(1, _N_TERMS - 1)
    subsets = [
        subset
        for size in range(len(indices) + 1)
        for subset in combinations(indices, size)
    ]
    fits = [_solve_ridge(gram, [0, *subset]) for subset in subsets]

    def loss(weights: np.ndarray) -> float:
        return (
            _squared_error(weights, gram)
            + RIDGE_PENALTY * weights[1:-1] @ weights[1:-1]
        )

    return min((fit for fit in fits if (fit[1:-1] >= 0).all()), key=loss)[1:-1]
