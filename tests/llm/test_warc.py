"""Tests for WARC round trips, standard record framing and recovery from corrupt records."""

import gzip
import hashlib
import io
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import PAGES_SCHEMA, random_text
from tests.rows import table
from tickloom.errors import InvalidConfig
from tickloom.llm.warc import read_warc, write_warc
from tickloom.llm.warc_records import gzip_record, read_records, format_sha1_digest


def make_record(block: bytes, **headers: str) -> bytes:
    return gzip_record({"WARC-Type": "resource", **headers}, block, 6)


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    long_text = random_text(200_000, 1)
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        *((page_id, "http://a.test/", at_limit) for page_id in (1, None, 9, 9, 2)),
        *((page_id, "http://b.test/", below_limit) for page_id in (3, 4)),
        (5, None, None),
        (6, "http://c.test/\r\nWARC-Type: revisit", framing),
        (-7, "http://ü.test/", long_text),
    ]
    pages = (
        table(spark, PAGES_SCHEMA, rows)
        .withColumn("digest", F.lit("clashes"))
        .repartition(3)
    )
    output_dir = tmp_path / "new archives"
    assert sum(
        row.n_records for row in write_warc(pages, str(output_dir)).collect()
    ) == len(rows)

    records = read_warc(spark, str(output_dir)).collect()
    assert Counter(row.page_id for row in records) == Counter(row[0] for row in rows)
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    record_ids = {row.page_id: row.headers["warc-record-id"] for row in records}
    for row in records:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.error) == (len(payload), None)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        if row.page_id in (1, 2, None):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 9, None)
            assert row.headers["warc-refers-to"] == record_ids[9]
        else:
            assert (row.record_type, row.refers_to, row.payload) == (
                "response",
                None,
                payload,
            )
    assert {row.url for row in records} >= {"about:blank", "http://ü.test/"}
    for path in output_dir.iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    pages = table(spark, PAGES_SCHEMA, [])
    output_dir = str(tmp_path / "archives")
    assert write_warc(pages, output_dir).collect() == []
    assert read_warc(spark, output_dir).collect() == []
    with pytest.raises(InvalidConfig, match="exists"):
        write_warc(pages, output_dir)


def test_relative_path_resolves_against_spark_working_directory(
    spark, tmp_path, monkeypatch
):
    """Changing Python's working directory does not change Spark's."""
    output_dir = os.path.relpath(tmp_path / "archives")
    new_cwd = tmp_path.joinpath(*"far below the first one".split())
    new_cwd.mkdir(parents=True)
    monkeypatch.chdir(new_cwd)
    write_warc(table(spark, PAGES_SCHEMA, [(1, None, "text")]), output_dir)
    assert [row.page_id for row in read_warc(spark, output_dir).collect()] == [1]


def test_very_large_header_round_trips():
    url = "http://a.test/" + "x" * (40 << 20)
    (record,) = read_records(
        io.BytesIO(make_record(b"page", **{"WARC-Target-URI": url}))
    )
    assert record.payload == b"page" and len(record.headers["warc-target-uri"]) == len(
        url
    )


# Test data for deliberately corrupted records, keyed by expected error message.
VALID_RECORD = gzip.decompress(make_record(b"some payload"))
WRONG_DIGEST = {"WARC-Payload-Digest": "sha1:" + "0" * 40}
CORRUPT_RECORDS = {
    "warc-block-digest does not match": gzip.compress(
        VALID_RECORD.replace(b"some", b"same")
    ),
    "warc-payload-digest does not match": make_record(b"x", **WRONG_DIGEST),
    "does not end at its content length": gzip.compress(
        VALID_RECORD.replace(b": 12\r", b": 11\r")
    ),
    "has no content length": gzip.compress(
        VALID_RECORD.replace(b"Content-Length", b"Length")
    ),
    "no WARC record": gzip.compress(b"plain text"),
    "incorrect data check": make_record(b"x")[:-8] + bytes(8),
    "incorrect header check": b"rubbish" * 5000,
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_corrupt_record_is_reported_without_affecting_other_records(problem):
    archive = make_record(b"before") + CORRUPT_RECORDS[problem] + make_record(b"after")
    before, corrupt, after = read_records(io.BytesIO(archive))
    assert (before.payload, corrupt.payload, after.payload) == (
        b"before",
        None,
        b"after",
    )
    assert problem in corrupt.error and corrupt.offset == len(make_record(b"before"))


def test_truncated_archive_preserves_complete_records():
    payload = random.Random(1).randbytes(100_000)
    digest = {"WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest())}
    complete, truncated = read_records(
        io.BytesIO(make_record(payload, **digest) + make_record(b"last")[:-12])
    )
    assert (
        complete.payload == payload
        and truncated.error == "the archive ends inside a record"
    )
