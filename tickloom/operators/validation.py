"""Validation checks that target rows must pass before they are posted to the ledger."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InvalidTargets
from tickloom.functions.numeric import is_finite
from tickloom.operators.series import Series, running_last, running_max
from tickloom.runtime import spread
from tickloom.schemas import TARGET_VALUES

REQUIRED_COLUMNS = ["ticker", "date", *TARGET_VALUES]

LEDGER_INPUT_COLUMNS = ["ret_1d", "target_weight_raw", "exec_cost_bps"]
"""Numeric columns used to compute the ledger."""


def require_target_columns(targets: DataFrame) -> None:
    """Raise ``InvalidTargets`` listing any required backtest columns missing from ``targets``."""
    missing = [name for name in REQUIRED_COLUMNS if name not in targets.columns]
    if missing:
        raise InvalidTargets(f"the targets lack these columns: {', '.join(missing)}")


def rule_violations(previous_date: Column) -> dict[str, Column]:
    """Return a violation predicate per rule, most severe first. Null and NaN numbers violate none."""
    return {
        "null_dates": F.col("date").isNull(),
        "decreasing_dates": F.col("date") < previous_date,
        "bad_closes": F.col("close") <= 0,
        "negative_costs": F.col("exec_cost_bps") < 0,
    }


def has_finite_values() -> Column:
    """Return a predicate matching rows whose ledger inputs are all finite."""
    return functools.reduce(
        operator.and_, (is_finite(F.col(name)) for name in LEDGER_INPUT_COLUMNS)
    )


def run_sanity_checks(targets: DataFrame, strict: bool = False) -> DataFrame:
    """Report each ticker's violation counts and most severe failure. If ``strict``, raise on failure."""
    rules = rule_violations(F.col("_previous_date"))
    violation_counts = [
        F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
    ]
    report = (
        _with_previous_date(targets)
        .groupBy("ticker")
        .agg(F.count("*").alias("n_rows"), *violation_counts)
        .withColumn(
            "first_failure",
            _first_matching_name({rule: F.col(rule) > 0 for rule in rules}),
        )
        .withColumn("passed", F.col("first_failure").isNull())
    )
    if strict:
        severity = F.array_position(F.lit(list(rules)), F.col("first_failure"))
        worst_failure = (
            report.filter(~F.col("passed")).orderBy(severity, "ticker").first()
        )
        if worst_failure:
            raise InvalidTargets(
                f"the targets of {worst_failure.ticker!r} have {worst_failure.first_failure}"
            )
    return report


def filter_valid_targets(targets: DataFrame, num_variants: int = 1) -> DataFrame:
    """Return rows with finite ledger inputs for tickers that pass ``run_sanity_checks``.

    A valid ticker's ingestion order matches its ledger order, so the ledger can reuse the
    partitioning and any segments from validation. Partitions are sized for the ledger to expand
    each row into ``num_variants`` variants.
    """
    validated = with_validation_columns(_with_previous_date(targets, num_variants))
    valid_targets = validated.filter(~F.col("_rejected") & has_finite_values())
    return valid_targets.drop("_previous_date", "_rejected")


def with_validation_columns(targets: DataFrame) -> DataFrame:
    """Add the columns that let ``run_sanity_checks`` and ``filter_valid_targets`` share one pass."""
    if "_rejected" in targets.columns:
        return targets
    is_invalid = _first_matching_name(
        rule_violations(F.col("_previous_date"))
    ).isNotNull()
    return _get_ingest_series(targets).accumulate(
        _with_previous_date(targets), _rejected=running_max(is_invalid).overall()
    )


def assert_valid_targets(targets: DataFrame) -> DataFrame:
    """Fail the job on the first row that violates a rule, without an extra pass over the data.

    Intended for targets computed in the same plan, which have no ingestion order to validate.
    """
    require_target_columns(targets)
    violated_rule = _first_matching_name(rule_violations(previous_date=F.col("date")))
    message = F.format_string("the targets of '%s' have %s", "ticker", violated_rule)
    return targets.filter(F.assert_true(violated_rule.isNull(), message).isNull())


def _get_ingest_series(targets: DataFrame) -> Series:
    return Series(
        ("ticker",), ("ingest_seq" if "ingest_seq" in targets.columns else "date",)
    )


def _with_previous_date(targets: DataFrame, num_variants: int = 1) -> DataFrame:
    require_target_columns(targets)
    if "_previous_date" in targets.columns:
        return targets
    ingest_series = _get_ingest_series(targets)
    previous_date = running_last(F.col("date")).before()
    rows = ingest_series.split(targets)
    if num_variants > 1:
        rows = spread(
            rows, *ingest_series.groups(rows), grows_to=num_variants * targets.count()
        )
    return ingest_series.accumulate(rows, _previous_date=previous_date)


def _first_matching_name(conditions: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
