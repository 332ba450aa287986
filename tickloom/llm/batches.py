"""Arrow and NumPy utilities for processing size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 * CHUNK_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    An executor holds three copies of each batch: as buffered rows, as Arrow vectors and in Python.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(batch_bytes))


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release unused memory to the OS when it finishes.

    Spark reuses Python workers across tasks, so an idle worker would otherwise retain that memory.
    """

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF. Only ``text`` is sent to Python."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_chunks(texts, chunk_bytes))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(with_memory_release(apply), return_type)(text)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``chunk_bytes``. An oversized text gets its own slice."""
    return (
        texts[span]
        for span in slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``, or holding one oversized item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        limit_index = np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")
        stop = max(start + 1, int(limit_index))
        yield slice(start, stop)
        start = stop


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no group spans batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        pending_end = (
            np.searchsorted(keys, pending[0][key][0].as_py(), "right") if pending else 0
        )
        if pending_end:
            pending.append(batch[:pending_end])
        if pending_end == len(keys):
            continue
        if pending:
            yield pa.concat_batches(pending)
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start > pending_end:
            yield batch[pending_end:last_group_start]
        pending = [batch[last_group_start:]]
    if pending:
        yield pa.concat_batches(pending)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, plus the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 if empty. Rounding errors do not carry across segments."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up ``query_keys`` in a table sorted by key, returning ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
