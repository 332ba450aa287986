"""End-to-end tests for the corpus reports and pipeline on sample, edge-case and empty datasets."""

import hashlib
import html
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import replace_random_words, random_text
from tickloom.llm import queries, statements

SQL_BY_QUERY = {
    queries.secret_findings: statements.SECRET_COUNTS_SQL,
    queries.url_verdicts: statements.FITTING_RULES_SQL,
    queries.quality_verdicts: statements.QUALITY_COUNTS_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
    queries.duplicate_classes: statements.DUPLICATE_CLASSES_SQL,
    queries.likelihood_scores: statements.WORD_MODEL_SCORES_SQL,
    queries.ranked_documents: statements.RANKED_DOCUMENTS_SQL,
}
REPORTS = [
    *SQL_BY_QUERY,
    queries.language_predictions,
    queries.benchmark_leaks,
    queries.token_digests,
    queries.main_texts,
    queries.nearest_vectors,
]

ITEM = random_text(30, 1)
COPIED = random_text(200, 2)
LONG = random_text(50_000, 3, "bb")
# The password below is a dummy credential for testing.
EDGE_CASE_DOCUMENTS = [
    (1, COPIED, "aa"),
    (1, COPIED, "aa"),
    (2, replace_random_words(COPIED, 1, 1), None),
    (3, f"{random_text(50, 4)} {ITEM}", "aa"),
    (4, f"{random_text(50, 5)} password=hunter2hunter2", "aa"),
    (None, LONG, "bb"),
    (5, None, "aa"),
    (6, "", None),
    (7, "12 34", "bb"),
]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run all queries concurrently, since a single query on small tables leaves most cores idle."""
    empty_dir = tmp_path_factory.mktemp("empty")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name in ("documents", "pages", "labels", "benchmark", "embeddings"):
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), empty_dir / f"{name}.parquet")
    docs = pa.table(list(zip(*EDGE_CASE_DOCUMENTS)), names=["doc_id", "text", "lang"])
    for name in ("n_chars", "score", "leaks", "secrets", "id"):
        docs = docs.append_column(name, pa.repeat(-1, len(docs)))
    pq.write_table(docs, edge_case_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), edge_case_dir / "benchmark.parquet"
    )

    data_dirs = {
        "sample": sample_dir,
        "empty": str(empty_dir),
        "odd": str(edge_case_dir),
    }
    cases = [(corpus_pipeline.run, "odd"), (corpus_pipeline.run, "empty")]
    cases += [
        (report, dataset) for dataset in ("sample", "empty") for report in REPORTS
    ]

    def run_query(query, dataset: str) -> pa.Table:
        return query(spark, data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def with_documents(results, sample_dir):
    """Return a function that joins a report's sample results to documents and labels on doc_id."""
    labels = {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}
    docs = {
        r["doc_id"]: r | labels.get(r["doc_id"], {})
        for r in read_rows(sample_dir, "documents")
    }

    def join_documents(report) -> list[dict]:
        rows = results[report, "sample"].result().to_pylist()
        assert sorted(row["doc_id"] for row in rows) == sorted(docs)
        return [docs[row["doc_id"]] | row for row in rows]

    return join_documents


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_reference_sql(results, sample_dir, report):
    expected = run_sql(SQL_BY_QUERY[report], sample_dir)
    assert_same_rows(
        results[report, "sample"].result().select(expected.column_names), expected
    )


@pytest.mark.parametrize("query", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(results, query):
    assert results[query, "empty"].result().num_rows == 0


def test_base_digest_matches_reported_rule_based_spans(with_documents):
    for row in with_documents(queries.secret_findings):
        base_spans = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("model")
        )
        assert row["base_sha256"] == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row["n_model"] == 0 or "token" in row["text"].lower()


def test_language_predictions_are_accurate_on_held_out_documents(with_documents):
    held_out = [
        row for row in with_documents(queries.language_predictions) if row["held_out"]
    ]
    assert (
        sum(row["lang_pred"] == row["lang"] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )


def test_cutoffs_reject_low_quality_documents_that_pass_base_rules(with_documents):
    rows = [
        row
        for row in with_documents(queries.quality_verdicts)
        if not row["base_failed"]
    ]
    bad_passed, good_passed = (
        [row["kept"] for row in rows if row.get("quality") == label] for label in (0, 1)
    )
    assert sum(good_passed) >= 0.95 * len(good_passed) and sum(bad_passed) < 0.1 * len(
        bad_passed
    )


def test_contamination_flag_matches_presence_of_benchmark_item(
    with_documents, sample_dir
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    for row in with_documents(queries.benchmark_leaks):
        text = normalize_text(row["text"])
        assert row["contaminated"] == any(item in text for item in items)


def test_digests_match_token_ids_and_original_text(with_documents, tokenizer):
    for row in with_documents(queries.token_digests):
        (token_ids,) = tokenizer.encode(pa.array([row["text"]])).to_pylist()
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(row["text"].encode()).hexdigest()


def test_extracted_main_text_matches_article_content(results, sample_dir):
    rows = results[queries.main_texts, "sample"].result().to_pylist()
    text_by_id = {row["page_id"]: row["text"] for row in rows}
    for page in read_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        words = html.unescape(re.sub("<.*?>", " ", article)).split()
        assert text_by_id[page["page_id"]] == " ".join(words)


def test_nearest_neighbour_search_has_high_recall_and_exact_scores(results, sample_dir):
    actual, expected = (
        {(row["query_id"], row["vec_id"]): row["score"] for row in rows.to_pylist()}
        for rows in (
            results[queries.nearest_vectors, "sample"].result(),
            run_sql(statements.EXACT_NEIGHBOURS_SQL, sample_dir),
        )
    )
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.99 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in matched_pairs
    )


def test_pipeline_applies_every_stage(results, tokenizer):
    output = results[corpus_pipeline.run, "odd"].result().sort_by("doc_id")
    expected_texts = [COPIED, f"{random_text(50, 5)} password=[SECRET]", LONG]
    assert output["doc_id"].to_pylist() == [1, 4, None]
    assert tokenizer.decode(output["token_ids"]).to_pylist() == [
        text.encode() for text in expected_texts
    ]
    assert output["n_chars"].to_pylist() == [len(text) for text in expected_texts]
    assert output["round_trips"].to_pylist() == [True] * 3
    assert all(
        output[name].to_pylist() == [-1] * 3
        for name in ("score", "leaks", "secrets", "id")
    )
