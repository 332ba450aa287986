"""Tests for each pipeline stage in isolation, with edge-case rows and conflicting column names."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text
from tests.rows import table

ITEM = random_text(30, 1)
TWICE = random_text(80, 2)
ROWS = [
    *[(1, TWICE, "aa")] * 2,
    (2, None, "aa"),
    (3, "", None),
    (4, f"{random_text(20, 3)} {ITEM}", "aa"),
    (None, random_text(30_000, 4, "bb"), "bb"),
]
CONFLICTING_COLUMNS = [
    "decoded",
    "score",
    "lang_pred",
    "leaks",
    "secrets",
    "id",
    "row",
    "count",
    "_",
]
EXPECTED_IDS_BY_STAGE = {
    "language_id": [1, 1, 4, None],
    "near_duplicates": [1, 2, 3, 4, None],
    "decontamination": [1, 1, 2, 3, None],
    "secret_scan": [1, 1, 2, 3, 4, None],
    "byte_bpe": [1, 1, 2, 3, 4, None],
}


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_returns_expected_rows_and_preserves_text_and_extra_columns(
    spark, tokenizer, tmp_path, name
):
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    docs_df = table(spark, DOCUMENTS_SCHEMA, ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    output = dict(STAGES)[name](spark, docs_df, str(tmp_path)).toArrow()
    doc_ids = output["doc_id"].to_pylist()
    text_by_id = {doc_id: text for doc_id, text, _ in ROWS}
    assert Counter(doc_ids) == Counter(EXPECTED_IDS_BY_STAGE[name])
    assert all(
        set(output[column].to_pylist()) == {"mine"} for column in CONFLICTING_COLUMNS
    )
    if name == "byte_bpe":
        decoded = tokenizer.decode(output["token_ids"]).to_pylist()
        assert decoded == [(text_by_id[doc_id] or "").encode() for doc_id in doc_ids]
    else:
        assert output.column_names == docs_df.columns
        assert output["text"].to_pylist() == [text_by_id[doc_id] for doc_id in doc_ids]
