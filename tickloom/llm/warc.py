"""Write pages as deduplicated WARC archives, and read archives into a DataFrame of records."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import CHUNK_BYTES, slice_by_size, sanitise_text
from tickloom.llm.tables import materialize
from tickloom.llm.warc_records import (
    Record,
    gzip_record,
    encode_headers,
    read_records,
    format_sha1_digest,
)
from tickloom.sources.files import qualify_path

# Standard WARC profile URI for a revisit record whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row to a new ``output_dir`` and return each file's ``n_records``.

    The payload is the full HTML in UTF-8, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the row with the largest ``page_id`` becomes a response record and the
    rest become revisit records. Rows tied for the largest id are all responses, and null ids sort
    lowest. A null or empty URL is written as ``about:blank``. Other columns are ignored. A path
    without a scheme resolves to Spark's default file system.

    Each task writes a hidden temporary file and renames it based only on its partition id, so task
    retries leave no partial or duplicate archives.
    """
    fs, path = _resolve_filesystem(qualify_path(pages.sparkSession, output_dir))
    if fs.get_file_info(path).type != FileType.NotFound:
        raise InvalidConfig(
            f"{output_dir} exists; archives are written to a new folder"
        )
    fs.create_dir(path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        task, n_records = TaskContext.get(), 0
        filename = f"part-{task.partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{filename}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for chunk in slice_by_size(batch["size"].to_numpy(), CHUNK_BYTES):
                    for page in batch[chunk].to_pylist():
                        archive.write(_serialize_page(page, date, compression_level))
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"file": [f"{output_dir}/{filename}"], "n_records": [n_records]}
        )

    records_df = _with_originals(pages, min_revisit_bytes)
    return materialize(records_df.mapInArrow(write_file, "file string, n_records long"))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``input_dir``, one row per record; empty if there are none.

    Files are distributed across tasks and streamed, so memory use scales with the largest record,
    not the largest file. Block and payload digests are verified. A corrupt record yields a row with
    only ``file``, ``offset`` and ``error``, without affecting other records. A revisit record has a
    null ``payload`` but reports the size and SHA-1 of the payload it refers to.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(uri)
            with io.BufferedReader(fs.open_input_file(path), CHUNK_BYTES) as stream:
                for record in read_records(stream):
                    rows.append(_record_to_row(uri, record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    return files_df.select("path").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and, for revisits, the ``original`` page that it duplicates.

    Counts are pre-aggregated before the shuffle, and only duplicated payloads are joined back.
    Spark broadcasts that materialized table if it is small, or else splits skewed join partitions.
    """
    payload = sanitise_text("html").cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    originals = (
        payloads.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined_df = payloads.join(materialize(originals), "digest", "left")
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original")))


def _serialize_page(page: dict, date: str, compression_level: int) -> bytes:
    original = page["original"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = encode_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return gzip_record(headers, block + page["payload"], compression_level)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return gzip_record(headers | revisit_headers, block, compression_level)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    """Percent-encode spaces and control characters in the URL, as they could terminate a header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or _DEFAULT_URL
    )


def _record_to_row(file: str, record: Record) -> dict:
    headers = record.headers
    if record.payload is None:
        size = _parse_int(record.http_headers.get("content-length"))
    else:
        size = len(record.payload)
    return {
        "file": file,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("warc-page-id")),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "headers": headers,
        "payload": record.payload,
        "payload_bytes": size,
        "payload_digest": record.payload_sha1,
        "error": record.error,
    }


def _parse_int(value: str | None) -> int | None:
    is_int64 = (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_int64 else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
