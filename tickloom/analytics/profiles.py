"""Low-cost approximate table profiling using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.calendar import utc_date

PROFILED_FEATURES = ("ret_1d", "vol_21d", "adv_dollars_20d", "hl_range")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

QUANTILE_ACCURACY = 5_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy."""

HLL_BITS = 14
"""HyperLogLog precision. Distinct counts use 2**14 registers, for a standard error of 0.8%."""


def approx_feature_quantiles(
    panel: DataFrame,
    features: Sequence[str] = PROFILED_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate the percentiles of each feature per calendar year, over all tickers."""
    probabilities = [percent / 100 for percent in percentiles]
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        for name in features
    ]
    estimates = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    return (
        panel.groupBy(F.year("date").alias("calendar_year"))
        .agg(F.array(*feature_stats).alias("pools"))
        .select("calendar_year", F.inline("pools"))
        .select("calendar_year", "feature", "n_values", F.inline(estimates))
        .select("calendar_year", "feature", "pct", "n_values", "estimate")
    )


def approx_news_coverage(raw_news: DataFrame) -> DataFrame:
    """Estimate the distinct articles and tickers loaded per month, per year and overall.

    Monthly HyperLogLog sketches are built in one pass, then merged for yearly and overall counts.
    """
    monthly_sketches = raw_news.groupBy(
        F.trunc(utc_date(F.col("loaded_at")), "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.nullif("id", F.lit("")), HLL_BITS).alias("articles"),
        # Sketches ignore empty strings, so hash first to include empty tickers in the count.
        F.hll_sketch_agg(F.xxhash64("ticker"), HLL_BITS).alias("tickers"),
    )
    month_str = F.col("month").cast("string")
    periods = F.array(
        month_str.substr(1, len("YYYY-MM")),
        month_str.substr(1, len("YYYY")),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("load_period", F.explode(periods))
        .groupBy("load_period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("articles")).alias(
                "distinct_articles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("distinct_tickers"),
        )
    )
