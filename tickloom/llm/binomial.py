"""Exact binomial probabilities and confidence bounds as Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.tables import let

_BISECTION_STEPS = 40


def binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials, for ``k / n < p < 1``."""
    log_binom_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_binom_coeff + k * F.log(p) + (n - k) * F.log1p(-p))
    # Terms decrease from k downwards; truncate once they are negligible in double precision.
    min_k = F.greatest(F.lit(0), k - F.ceil(10 * F.sqrt(n)) - 50)

    def add_term(acc: Column, j: Column) -> Column:
        next_term = acc["term"] * j / (n - j + 1) * (1 - p) / p
        return F.struct(
            (acc["total"] + acc["term"]).alias("total"), next_term.alias("term")
        )

    initial = F.struct(F.lit(0.0).alias("total"), pmf_at_k.alias("term"))
    return F.aggregate(F.sequence(k, min_k, F.lit(-1)), initial, add_term)["total"]


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: Column) -> Column:
    """Return the Clopper-Pearson upper bound: the rate above which ``P(X <= k) < alpha``.

    The bound is 1 if there are no trials or every trial is a success.
    """

    def make_interval(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def bisect(interval: Column, _: Column) -> Column:
        mid = (interval["low"] + interval["high"]) / 2
        upper = make_interval(mid, interval["high"])
        lower = make_interval(interval["low"], mid)
        return F.when(binomial_cdf(k, n, mid) > alpha, upper).otherwise(lower)

    steps = F.array_repeat(F.lit(0), _BISECTION_STEPS)
    bound = F.aggregate(steps, make_interval(F.try_divide(k, n), F.lit(1.0)), bisect)[
        "high"
    ]
    return F.when(k < n, bound).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)`` by table lookup up to 20, then Stirling's series (accurate to 1e-12)."""

    def stirling(x: Column) -> Column:
        correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
        return (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + correction

    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(
        let(n.cast("double"), stirling)
    )
