"""Risk parity allocation: capital shares that equalize each account's portfolio risk contribution.

The covariance matrix is quadratic in the number of accounts, so it is never materialized. Let ``z``
be an account's centred returns scaled to unit norm, and ``u`` its share times its volatility. Equal
risk contribution means ``u * (d * u + z . portfolio) = 1``, where ``portfolio`` is the sum of
``u * z`` over all accounts and ``d`` is the shrinkage term ``_DIAGONAL_WEIGHT``. Given
``portfolio``, which has one entry per date, this quadratic is solved independently per account.
Newton's method finds the fixed point of ``portfolio``, using conjugate gradients for each step, so
a pass over the accounts exchanges only one date-indexed vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import NotConverged
from tickloom.functions.numeric import EPSILON
from tickloom.functions.sizing import VOLATILITY_FLOOR
from tickloom.runtime import checkpointed
from tickloom.schemas import DAY_KEY

COVARIANCE_SHRINKAGE = 0.5
"""Multiplier applied to the off-diagonal entries of the covariance matrix."""

_DIAGONAL_WEIGHT = (1 - COVARIANCE_SHRINKAGE) / COVARIANCE_SHRINKAGE
_ACCOUNTS_PER_BATCH = 2_048
_MAX_REFINEMENTS = 50


@dataclass(frozen=True, eq=False)
class _PortfolioEstimate:
    """An estimate of portfolio returns, indexed by ledger date in days since the Unix epoch."""

    calendar: np.ndarray
    returns: np.ndarray

    def accounts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (tickers, volatilities, ``z``, ``u``) for non-constant accounts."""
        for batch in batches:
            for start in range(0, len(batch), _ACCOUNTS_PER_BATCH):
                chunk = batch.slice(start, _ACCOUNTS_PER_BATCH)
                days, values = (
                    field.to_numpy() for field in chunk["days"].flatten().flatten()
                )
                row_idx = np.repeat(
                    np.arange(len(chunk)), chunk["days"].value_lengths().to_numpy()
                )
                series = np.zeros((len(chunk), len(self.calendar)))
                series[row_idx, np.searchsorted(self.calendar, days)] = values
                series -= series.mean(axis=1, keepdims=True)
                norms = np.linalg.norm(series, axis=1)
                volatility = norms / math.sqrt(max(len(self.calendar) - 1, 1))
                has_variance = volatility > VOLATILITY_FLOOR
                z = series[has_variance] / norms[has_variance, None]
                # Positive root of the quadratic, in a form that avoids catastrophic cancellation.
                u = np.exp(
                    -np.arcsinh(z @ self.returns / (2 * math.sqrt(_DIAGONAL_WEIGHT)))
                ) / math.sqrt(_DIAGONAL_WEIGHT)
                yield chunk["ticker"].filter(has_variance), volatility[
                    has_variance
                ], z, u

    def miss(self, accounts: DataFrame) -> np.ndarray:
        """Return the fixed-point residual: the implied portfolio returns minus this estimate."""
        return self._total(accounts, lambda z, u: u @ z) - self.returns

    def response(self, accounts: DataFrame, direction: np.ndarray) -> np.ndarray:
        """Return the negative directional derivative of the residual along ``direction``."""
        return direction + self._total(
            accounts,
            lambda z, u: (z @ direction * u**2 / (1 + _DIAGONAL_WEIGHT * u**2)) @ z,
        )

    def _total(
        self, accounts: DataFrame, term: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Sum ``term(z, u)`` over all accounts, returning one value per date."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (term(z, u) for _, _, z, u in self.accounts(batches)), 0 * self.returns
            )
            yield pa.record_batch({"day": self.calendar, "value": sums})

        partial_sums = accounts.mapInArrow(sum_partition, "day int, value double")
        totals = partial_sums.groupBy("day").agg(F.sum("value").alias("value"))
        return totals.toArrow().sort_by("day")["value"].to_numpy()

    def weights(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each account's volatility and unnormalized weight."""
        for tickers, volatility, _, u in self.accounts(batches):
            yield pa.record_batch(
                {"ticker": tickers, "daily_vol": volatility, "weight": u / volatility}
            )


def risk_parity_allocation(
    ledger: DataFrame, min_rows: int = 60, tolerance: float = 1e-7, max_steps: int = 100
) -> DataFrame:
    """Compute ``daily_vol`` and ``capital_share`` for each eligible account.

    Eligible accounts have at least ``min_rows`` rows and non-constant returns. Returns are
    zero-filled on ledger dates where an account has no row.

    Raises:
        NotConverged: if the Newton step still exceeds ``tolerance`` after ``max_steps``.
    """
    daily_return = F.struct(F.unix_date("date").alias("day"), "ret")
    accounts = checkpointed(
        ledger.groupBy(*DAY_KEY)
        .agg(F.sum("strategy_ret_1d").alias("ret"), F.count("*").alias("rows"))
        .groupBy("ticker")
        .agg(F.collect_list(daily_return).alias("days"), F.sum("rows").alias("rows"))
    )
    dates = accounts.select(F.explode("days.day")).distinct()
    calendar = np.sort(dates.toArrow()[0].to_numpy())
    eligible = accounts.filter(F.col("rows") >= min_rows).drop("rows")

    estimate = _solve(
        eligible,
        _PortfolioEstimate(calendar, np.zeros(len(calendar))),
        tolerance,
        max_steps,
    )
    weighted = eligible.mapInArrow(
        estimate.weights, "ticker string, daily_vol double, weight double"
    )
    weighted = checkpointed(weighted)
    share = F.col("weight") / weighted.agg(F.sum("weight")).scalar()
    return weighted.select("ticker", "daily_vol", share.alias("capital_share"))


def _solve(
    accounts: DataFrame, estimate: _PortfolioEstimate, tolerance: float, max_steps: int
) -> _PortfolioEstimate:
    """Find the fixed point by Newton's method, halving steps that fail to reduce the residual."""
    if not len(estimate.calendar):
        return estimate
    best_norm = math.inf
    step = np.zeros_like(estimate.returns)
    for _ in range(max_steps):
        candidate = replace(estimate, returns=estimate.returns + step)
        residual = candidate.miss(accounts)
        if np.linalg.norm(residual) >= best_norm:
            step /= 2
            continue
        estimate = candidate
        best_norm = np.linalg.norm(residual)
        step = _newton_step(accounts, estimate, residual)
        if np.linalg.norm(step) <= tolerance * (1 + np.linalg.norm(estimate.returns)):
            return replace(estimate, returns=estimate.returns + step)
    raise NotConverged(f"the capital shares have not converged in {max_steps} steps")


def _newton_step(
    accounts: DataFrame, estimate: _PortfolioEstimate, rhs: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, with tighter tolerance near convergence."""
    step = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    tolerance = np.clip(np.linalg.norm(rhs), 1e-4, 0.1) * np.linalg.norm(rhs)
    for _ in range(_MAX_REFINEMENTS):
        if np.linalg.norm(residual) <= max(tolerance, EPSILON):
            break
        matvec = estimate.response(accounts, direction)
        squared_norm = residual @ residual
        step_size = squared_norm / (direction @ matvec)
        step = step + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / squared_norm * direction
    return step
