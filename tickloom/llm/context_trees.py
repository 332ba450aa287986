"""PPM context trees (escape method C, full exclusion), held in task memory or as DataFrames.

A gram is a context plus the next byte. Strings of up to seven bytes are packed into one integer: a
sentinel 1 followed by the bytes. Costs are multiples of 2^-24 bits, so sums are exact and code
lengths do not depend on the order in which partial results from tasks are merged.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import lookup_sorted
from tickloom.llm.tables import materialize

ROOT = 1

_STEPS_PER_BIT = 1 << 24
_UNSEEN_BYTE_BITS = 8.0


@dataclass(frozen=True)
class ContextTree:
    """In-memory PPM model for one language, with gram and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build the tree from sorted grams of all lengths."""
        contexts, first_idx, context_idx, n_distinct = np.unique(
            grams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts, len(contexts)) + n_distinct
        # An escape excludes this context's bytes from the next lower-order context. The counts are
        # static, so the remaining probability mass there can be folded into the escape cost.
        suffix_idx = np.searchsorted(
            grams, _gram_suffixes(grams, np.maximum(_gram_lengths(grams) - 1, 1))
        )
        excluded = np.bincount(context_idx, counts[suffix_idx], len(contexts))
        remaining_mass = np.where(
            contexts == ROOT,
            1 - n_distinct / 256,
            1 - excluded / totals[context_idx[suffix_idx[first_idx]]],
        )
        inverse_probs = (
            totals[context_idx] / counts,
            totals / n_distinct * remaining_mass,
        )
        gram_bits, escape_bits = (
            np.rint(np.log2(x) * _STEPS_PER_BIT) / _STEPS_PER_BIT for x in inverse_probs
        )
        return cls(grams, gram_bits, contexts, escape_bits)

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the cost in bits of each gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _gram_suffixes(grams[pending], length)
            cost = lookup_sorted(self.grams, self.gram_bits, suffixes, np.nan)
            escaped = np.isnan(cost)
            cost[escaped] = lookup_sorted(
                self.contexts, self.escape_bits, suffixes[escaped] >> 8, 0.0
            )
            bits[pending] += cost
            pending = pending[escaped]
        bits[pending] += _UNSEEN_BYTE_BITS
        return bits


@dataclass(frozen=True)
class StoredTrees:
    """``ContextTree`` costs for all languages, in DataFrames never collected to the driver.

    A context has at most 256 grams, and a gram at most 256 extensions, so no join has a hot key.
    """

    order: int
    languages: list[str]
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def from_counts(
        cls, counts: DataFrame, order: int, languages: list[str]
    ) -> "StoredTrees":
        """Build the trees from the count ``n`` per ``lang`` and ``gram``, for all gram lengths."""

        def pivot_costs(df: DataFrame, key: str, output_col: str) -> DataFrame:
            bits = F.rint(F.log2("odds") * _STEPS_PER_BIT) / _STEPS_PER_BIT
            lang_cols = [str(i) for i in range(len(languages))]
            wide = (
                df.groupBy(key)
                .pivot("lang", languages)
                .agg(F.max(bits))
                .toDF(key, *lang_cols)
            )
            return materialize(wide.select(key, F.array(*lang_cols).alias(output_col)))

        gram = F.col("gram")
        total = F.col("total")
        n_distinct = F.count("*")
        context_total = F.sum(F.col("n") + 1).over(
            Window.partitionBy("lang", "context")
        )
        with_context = counts.withColumn("context", F.shiftright(gram, 8))
        nodes = materialize(with_context.withColumn("total", context_total))
        suffixes = (
            F.when(gram >= 256 ** (n + 1), gram_suffix(n)) for n in range(order, -1, -1)
        )
        backoff = nodes.select(
            "lang", gram.alias("shorter"), F.struct("n", total).alias("below")
        )
        excluded_mass = F.coalesce(
            F.sum("below.n") / F.max("below.total"), n_distinct / 256
        )
        escapes = (
            nodes.withColumn("shorter", F.coalesce(*suffixes))
            .join(backoff, ["lang", "shorter"], "left")
            .groupBy("lang", "context")
            .agg((F.max(total) / n_distinct * (1 - excluded_mass)).alias("odds"))
        )
        gram_costs = pivot_costs(
            nodes.withColumn("odds", total / F.col("n")), "gram", "coded"
        )
        return cls(
            order, languages, gram_costs, pivot_costs(escapes, "context", "escapes")
        )

    def priced(self, df: DataFrame) -> DataFrame:
        """Return each distinct full-length ``gram`` with its per-language cost in ``bits``."""

        def compute_cost(backoff_bits: Column, lang: Column) -> Column:
            return F.coalesce(
                F.get("coded", lang),
                F.zeroifnull(F.get("escapes", lang)) + backoff_bits,
            )

        distinct_grams = materialize(df.select("gram").distinct())
        unseen_bits = F.array_repeat(F.lit(_UNSEEN_BYTE_BITS), len(self.languages))
        costs = df.sparkSession.range(ROOT, ROOT + 1).withColumn("bits", unseen_bits)
        for length in range(1, self.order + 2):
            join_keys = {
                "context": F.shiftright("gram", 8),
                "shorter": gram_suffix(length - 1),
            }
            costs = (
                distinct_grams.select(gram_suffix(length).alias("gram"))
                .distinct()
                .withColumns(join_keys)
                .join(self.grams, "gram", "left")
                .join(self.contexts, "context", "left")
                .join(costs.toDF("shorter", "below"), "shorter")
                .select("gram", F.transform("below", compute_cost).alias("bits"))
            )
        return materialize(costs)


def gram_suffix(length: int) -> Column:
    """Return the last ``length`` bytes of the ``gram`` column as a packed integer."""
    return F.col("gram") % 256**length + 256**length


def _gram_lengths(grams: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(1, 8), grams, "right")


def _gram_suffixes(grams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return (grams & (256**length - 1)) + 256**length
