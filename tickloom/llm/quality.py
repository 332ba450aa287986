"""Quality filtering with risk-controlled cutoffs, using only built-in DataFrame functions.

Fixed base rules reject short and highly repetitive texts. Every other rule has a nominal limit, and
each stratum scales all limits by a single factor chosen from a grid of levels. Labelled documents,
which are not used to define the rules, serve as the holdout: a level is certified if the exact
binomial upper bound on its false rejection rate is within the allowed risk.

A stricter level rejects everything a looser one does, so a stratum's levels form a fixed-sequence
test that needs no multiple-testing correction. Across strata, a Bonferroni correction makes all
bounds hold simultaneously. Any certified level is then valid, and the one with the fewest holdout
errors is selected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.llm.binomial import clopper_pearson_upper_bound
from tickloom.llm.tables import let, materialize, with_struct_fields
from tickloom.runtime import broadcast_if_small

# The value of each metric above which a text is likely to be low quality.
NOMINAL_LIMITS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.5,
    "repeated_word_share": 0.4,
    "capital_share": 0.25,
    "non_letter_share": 0.2,
    "mean_word_length": 12.0,
}

_WHITESPACE = r"\x20\x09-\x0D"
# Level k scales the limits by 2 ** (k / 8). The top level, _OPEN, is unbounded and rejects nothing.
_LEVELS_PER_DOUBLING = 8
_STRICTEST, _OPEN = -16, 41


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rule limits and the maximum false rejection rate of their cutoffs per stratum."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    limits: dict[str, float] = field(default_factory=NOMINAL_LIMITS.copy)

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise InvalidConfig("the risk and the confidence must lie between 0 and 1")
        if (
            self.limits.keys() - NOMINAL_LIMITS.keys()
            or min(self.limits.values(), default=0) <= 0
        ):
            raise InvalidConfig(
                f"give positive limits for some of {', '.join(NOMINAL_LIMITS)}"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Measure each full text once, calibrate on ``labels``, and flag which documents are ``kept``.

    Returns ``doc_id``, ``stratum``, the counts and the verdict for every input row, including
    duplicates, and drops other input columns. A null or empty text has no words and fails the base
    rules. Null is a regular stratum, and a null id matches no label. Without enough labels to
    certify a cutoff, only the base rules apply. A document exactly at its cutoff is kept.
    """
    stratified_docs = docs.select("doc_id", F.col(stratum).alias("stratum"), "text")
    doc_metrics = materialize(measure_quality(stratified_docs, policy).drop("text"))
    return apply_cutoffs(
        doc_metrics, materialize(calibrate_cutoffs(doc_metrics, labels, policy))
    )


def measure_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add text counts, ``base_failed``, ``worst_rule`` and its ``severity`` (metric / limit)."""
    with_counts = with_struct_fields(
        docs, _text_counts(F.coalesce(F.col("text").cast("string"), F.lit("")))
    )
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    n_repeated = F.col("n_repeat_words")
    metrics = {
        "symbols_per_word": F.try_divide("n_symbols", n_words),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": F.try_divide(n_repeated, n_words),
        "capital_share": F.try_divide("n_capitals", n_chars),
        "non_letter_share": F.try_divide("n_non_letters", n_chars),
        "mean_word_length": F.try_divide(n_chars, n_words),
    }
    severities = [
        F.struct(
            F.coalesce(metrics[rule] / limit, F.lit(0.0)).alias("x"),
            F.lit(rule).alias("r"),
        )
        for rule, limit in policy.limits.items()
    ]
    worst = F.array_max(F.array(*severities))
    too_repetitive = 100 * n_repeated > policy.max_repeated_percent * n_words
    return with_counts.withColumns(
        {
            "base_failed": (n_words < policy.min_words) | too_repetitive,
            "worst_rule": F.when(n_words > 0, worst["r"]),
            "severity": worst["x"],
        }
    )


def calibrate_cutoffs(
    doc_metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute each stratum's severity ``cutoff`` and the ``risk_bound`` on its false rejection rate.

    The bound applies to good documents that pass the base rules. Strata with too few of them to
    certify a level are ``pooled``, and their bound holds for the pool. A document counts as good
    if any of its labels has ``quality`` 1; null labels are ignored.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    holdout = materialize(
        doc_metrics.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", _min_passing_level().alias("level"))
        .join(doc_labels, "doc_id")
        .distinct()
        .groupBy("stratum", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    groups = materialize(_test_groups(doc_metrics, holdout, policy))
    alpha = (1 - policy.confidence) / max(groups.select("group").distinct().count(), 1)

    level_grid = F.explode(F.sequence(F.lit(_STRICTEST), F.lit(_OPEN))).alias("level")
    looser_levels = (
        Window.partitionBy("group")
        .orderBy("level")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    level_stats = (
        _join_on_stratum(holdout, groups)
        .unionByName(groups.select("group", level_grid), allowMissingColumns=True)
        .fillna(0, ["good", "bad"])
        .groupBy("group", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .select(
            "group",
            "level",
            F.sum("good").over(Window.partitionBy("group")).alias("n_good"),
            F.coalesce(F.sum("good").over(looser_levels), F.lit(0)).alias(
                "good_rejected"
            ),
            F.coalesce(F.sum("bad").over(looser_levels), F.lit(0)).alias(
                "bad_rejected"
            ),
        )
    )
    is_unbounded = F.col("level") == _OPEN
    risk_bound = clopper_pearson_upper_bound(
        F.col("good_rejected"), F.col("n_good"), F.lit(alpha)
    )
    candidate = F.struct(
        (F.col("good_rejected") - F.col("bad_rejected")).alias("errors"),
        F.abs("level").alias("steps_from_nominal"),
        "level",
        F.when(is_unbounded, 0.0).otherwise(risk_bound).alias("risk_bound"),
        "n_good",
        "good_rejected",
    )
    certified = let(
        candidate, lambda c: F.when(c["risk_bound"] <= policy.max_false_rejection, c)
    )
    best_levels = (
        level_stats.groupBy("group")
        .agg(F.min(certified).alias("best"))
        .select("group", "best.*")
    )
    cutoff = F.when(is_unbounded, math.inf).otherwise(
        F.pow(2, F.col("level") / _LEVELS_PER_DOUBLING)
    )
    return groups.join(best_levels, "group").select(
        "stratum",
        "group.pooled",
        cutoff.alias("cutoff"),
        "risk_bound",
        "n_good",
        "good_rejected",
    )


def apply_cutoffs(doc_metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``cutoff``, ``risk_bound`` and ``kept``. Only the base rules apply to unknown strata."""
    cutoff_lookup = broadcast_if_small(
        cutoffs.select("stratum", "cutoff", "risk_bound")
    )
    within_cutoff = F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True))
    joined = _join_on_stratum(doc_metrics.drop("cutoff", "risk_bound"), cutoff_lookup)
    return joined.withColumn("kept", ~F.col("base_failed") & within_cutoff)


def _test_groups(
    doc_metrics: DataFrame, holdout: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Assign each stratum its own test ``group``, pooling those with too few good documents."""
    alpha = (1 - policy.confidence) / (holdout.select("stratum").distinct().count() + 1)
    min_sample_size = math.log(alpha) / math.log1p(-policy.max_false_rejection)
    strata = doc_metrics.select("stratum", F.lit(0).alias("good"))
    sample_sizes = (
        strata.union(holdout.select("stratum", "good")).groupBy("stratum").sum("good")
    )
    is_pooled = F.col("sum(good)") < min_sample_size
    group = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("name")
    )
    return sample_sizes.select("stratum", group.alias("group"))


def _join_on_stratum(df: DataFrame, per_stratum: DataFrame) -> DataFrame:
    join_condition = F.col("rows.stratum").eqNullSafe(F.col("per_stratum.stratum"))
    added_columns = [
        f"per_stratum.{name}" for name in per_stratum.columns if name != "stratum"
    ]
    joined = df.alias("rows").join(
        per_stratum.alias("per_stratum"), join_condition, "left"
    )
    return joined.select("rows.*", *added_columns)


def _min_passing_level() -> Column:
    level = F.ceil(F.log2("severity") * _LEVELS_PER_DOUBLING)
    return F.least(F.greatest(level, F.lit(_STRICTEST)), F.lit(_OPEN)).cast("int")


def _text_counts(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(rf"^\p{{L}}{_WHITESPACE}\p{{M}}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE}]"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting strings is slow, so trigrams are first sorted as longs, with the hash in the high bits
    and the position in the low bits. Only those with matching hashes are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(entry: Column) -> Column:
        return F.array(entry["start"], entry["start"] + 1, entry["start"] + 2)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    candidates = _find_duplicate_entries(
        F.transform(starts, encode_trigram), lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, decode_trigram), lambda entry: entry["words"]
    )
    positions = F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    return F.when(F.size(words) > 3, F.size(positions)).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Sorting the entries must also sort their keys."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
