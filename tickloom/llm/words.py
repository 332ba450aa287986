"""Vectorized 64-bit hashing of words and word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import sizes_to_offsets, concat_ranges, to_bytes_and_offsets

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Byte translation tables that map separators, and only separators, to 0.
_NON_WHITESPACE_TABLE = bytes(
    0 if bytes([b]).isspace() else b or 0xFF for b in range(256)
)
_ALPHANUMERIC_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).isalnum() else 0 for b in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(
    texts: pa.Array, keep_punctuation: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased words, returning a flat hash array and each text's offsets into it.

    Words are split on ASCII whitespace, or are alphanumeric runs if ``keep_punctuation`` is False.
    """
    texts = pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    if not keep_punctuation:
        texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    data, text_offsets = to_bytes_and_offsets(texts)
    translation = _NON_WHITESPACE_TABLE if keep_punctuation else _ALPHANUMERIC_TABLE
    padded = data.tobytes().translate(translation) + bytes(8)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(padded, np.uint8) != 0, prepend=False)
    )
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)).astype(
            np.uint64
        )

    hashes = mix64(read_chunks(starts, sizes))
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    word_idx = np.repeat(long_idx, tail_counts)
    tail_chunks = (
        read_chunks(starts[word_idx] + offsets, sizes[word_idx] - offsets)
        + offsets.astype(np.uint64) * _GOLDEN_GAMMA
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail_chunks), sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, text_offsets)


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each shingle of ``width`` consecutive words, in order."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = hashes * _GOLDEN_GAMMA + word_hashes[offset : offset + count]
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. For integers this is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
