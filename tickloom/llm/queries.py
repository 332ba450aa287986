"""Report queries that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import Tokenizer, encode_and_decode
from tickloom.llm.decontamination import find_leaks
from tickloom.llm.html_extraction import (
    extract_main_text,
    fit_content_weights,
    label_by_markup,
)
from tickloom.llm.language_id import identify_languages, train_language_models
from tickloom.llm.lexical_search import rank_documents
from tickloom.llm.lm_scoring import score_texts, train_language_model
from tickloom.llm.near_duplicates import jaccard_classes
from tickloom.llm.quality import evaluate_quality
from tickloom.llm.secret_labels import build_labelled_findings
from tickloom.llm.secret_model import train_secret_model
from tickloom.llm.secret_scan import BASE_KINDS, MODEL_KIND, scan_secrets
from tickloom.llm.tables import in_fold, read_table
from tickloom.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tickloom.llm.vector_search import build_index, nearest_neighbours
from tickloom.llm.warc import read_warc, write_warc
from tickloom.runtime import new_scratch_path

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and spans of secrets in each document without exposing their values."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_by_kind(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs, train_secret_model(build_labelled_findings(docs))).select(
        "doc_id",
        *map(count_by_kind, BASE_KINDS),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_by_kind(MODEL_KIND),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl policy, falling back to host reputation."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(3, 1)
    )
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts and whether it passes its language's cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_columns = ["worst_rule", "severity", "cutoff", "risk_bound"]
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", *reason_columns
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count and closest benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    encoded = encode_and_decode(
        read_table(spark, data_dir, "documents"), Tokenizer.load()
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files in the shared scratch directory and read their records back."""
    warc_dir = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and its number of directly similar documents."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with weights fitted on pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_weights(label_by_markup(pages)))
    return extracted.select("page_id", "url", "text", "n_chars")


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with language models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", in_fold(7, 2).alias("held_out"))
    model = train_language_model(docs.filter(~F.col("held_out")), Tokenizer.load())
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    count_columns = ["n_tokens", "n_known", train_tokens]
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "n_subwords"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0)
    )
