"""Corpus pipeline: language filtering, deduplication, decontamination, secret redaction and BPE.

    spark-submit corpus_pipeline.py <data folder> <output folder>

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the cluster's shared folder, so losing an executor recomputes at most part of one stage.

Every stage passes extra columns through unchanged, whatever their names, unless it documents an
output column of the same name. Null ids and duplicate rows get no special treatment.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import build_session
from tickloom.llm.bpe import Tokenizer, encode_and_decode
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language_id import filter_by_language_score, train_language_models
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.secret_labels import build_labelled_findings
from tickloom.llm.secret_model import train_secret_model
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.tables import read_table, unused_column_name, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match.

    Language models are trained on the rows that have a ``lang``; if none do, the result is empty.
    """
    return filter_by_language_score(docs, train_language_models(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of exact or near duplicates.

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null text). No rows are dropped."""
    redacted = redact_secrets(docs, train_secret_model(build_labelled_findings(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null or empty text yields no tokens.

    ``round_trips`` is true if the ids decode to exactly the original bytes. These three columns
    overwrite any existing columns of the same name.
    """
    temp_col = unused_column_name(docs)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    encoded = encode_and_decode(
        docs.withColumnRenamed("decoded", temp_col), Tokenizer.load()
    )
    checked = encoded.withColumn("round_trips", round_trips).drop("text", "decoded")
    return checked.withColumnRenamed(temp_col, "decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
