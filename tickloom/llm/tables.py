"""DataFrame utilities shared by the corpus operators."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import sanitise_text
from tickloom.runtime import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    The data is computed once and survives executor loss. Unlike a checkpoint, it is compressed,
    supports column pruning and has a known size.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct_col)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, using CRC-32 of its string; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by content hash, independently of row order."""
    fraction = 1.1 * limit / max(df.count(), 1)
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(F.pmod(row_hash, F.lit(1 << 40)) < fraction * (1 << 40))
        .orderBy(row_hash)
        .limit(limit)
    )


def min_count_thresholds(
    counts: DataFrame, group: Column, limit: int
) -> dict[object, int]:
    """Estimate the lowest threshold on the count ``n`` that keeps each group within its budget.

    The budget of ``limit`` rows is split evenly across groups. Only a histogram is collected to the
    driver, with at most eight bins for each doubling of the count.
    """
    bins = counts.groupBy(group.alias("group"), F.floor(8 * F.log2("n")))
    histograms = defaultdict(list)
    for group_key, _, max_count, num_rows in bins.agg(
        F.max("n"), F.count("*")
    ).collect():
        histograms[group_key].append((max_count, num_rows))
    thresholds = dict.fromkeys(histograms, 1)
    for group_key, histogram in histograms.items():
        budget = limit // len(histograms)
        for max_count, num_rows in sorted(histogram, reverse=True):
            budget -= num_rows
            if budget < 0:
                thresholds[group_key] = max_count + 1
                break
    return thresholds


def aggregate_by_key(
    input_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` without disabling skew handling in an adjacent join.

    Adaptive query execution splits a skewed join partition only if no aggregation shares the join's
    partitioning. Grouping by a struct of the keys forces a separate shuffle.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        input_df.groupBy(F.struct(*keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )


def text_key() -> Column:
    """Return the SHA-256 of the full text, used to key results without storing the text."""
    return F.unhex(F.sha2(sanitise_text(), 256)).alias("key")


def with_text_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join (``text_key``, value) results as ``output_col``; unmatched texts get null."""
    join_key = unused_column_name(docs) + output_col
    keyed_df = docs.withColumn(join_key, text_key())
    return (
        keyed_df.drop(output_col)
        .join(materialize(results.toDF(join_key, output_col)), join_key, "left")
        .drop(join_key)
    )
