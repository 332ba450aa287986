"""SimHash fingerprints of sliding windows, and an exact search within a Hamming radius."""

import numpy as np

from tickloom.llm.batches import sizes_to_offsets, concat_ranges, slice_by_size

MAX_WEIGHT = 4

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Batch sizes small enough for the intermediate arrays to fit in the CPU cache.
_HASHES_AT_ONCE = 4096
_COMPARISONS_AT_ONCE = 32_768


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, windows: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash of each window of weighted hashes.

    ``windows`` maps each window size to its sorted start offsets. Each bit is set by weighted
    majority vote. Votes are computed from prefix sums of 64 counters packed into a few machine
    words. The prefix sums may overflow, but the difference of two is exact because the counters of
    a single window fit in their lanes.
    """
    max_window_size = max(windows, default=1)
    lane_dtype = np.min_scalar_type(MAX_WEIGHT * max_window_size)
    cumulative_weights = sizes_to_offsets(weights)
    fingerprints = {
        size: np.empty(len(starts), np.uint64) for size, starts in windows.items()
    }
    for offset in range(0, len(hashes), _HASHES_AT_ONCE):
        batch = slice(offset, offset + _HASHES_AT_ONCE + max_window_size)
        counters = np.zeros((len(hashes[batch]) + 1, 64), lane_dtype)
        counters[1:] = np.unpackbits(hashes[batch].view(np.uint8)).reshape(-1, 64)
        packed = counters.view(np.uint64)
        packed[1:] *= weights[batch, None].astype(np.uint64)
        packed = packed.cumsum(axis=0)
        for size, all_starts in windows.items():
            batch_windows = slice(
                *all_starts.searchsorted([offset, offset + _HASHES_AT_ONCE])
            )
            starts, stops = all_starts[batch_windows], all_starts[batch_windows] + size
            votes = packed.take(stops - offset, axis=0) - packed.take(
                starts - offset, axis=0
            )
            half_weights = (
                (cumulative_weights[stops] - cumulative_weights[starts]) // 2
            ).astype(lane_dtype)
            fingerprints[size][batch_windows] = np.packbits(
                votes.view(lane_dtype) > half_weights[:, None]
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012): finds every fingerprint within ``radius`` bits.

    Fingerprints are split into four blocks. Any pair within the radius differs by at most
    ``radius // 4`` bits in some block, so each block has a hash table that replicates a fingerprint
    to every bucket within that distance. If that exceeds ``max_copies`` buckets, only the nearest
    are used, and queries cover the remaining distance by probing neighbouring buckets. The results
    are the same either way.
    """

    def __init__(
        self, fingerprints: np.ndarray, radius: int, max_copies: int = _BLOCK_VALUES
    ) -> None:
        block_radius = radius // _BLOCKS
        indexed_radius = sum(
            len(_bit_flip_masks(bits)) <= max_copies
            for bits in range(1, block_radius + 1)
        )
        flip_masks = _bit_flip_masks(indexed_radius)
        self._probes = _bit_flip_masks(block_radius - indexed_radius)
        self._radius, self._tables = radius, []
        for block in _blocks(fingerprints):
            buckets = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = sizes_to_offsets(
                np.bincount(buckets, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            self._tables.append((offsets, entries, fingerprints[entries]))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return all pairs within the radius, possibly with duplicates.

        Row 0 holds query indices and row 1 holds fingerprint indices.
        """
        pairs = [np.empty((2, 0), np.int64)]
        for block, (offsets, entries, fingerprints) in zip(
            _blocks(queries), self._tables
        ):
            # Sort queries by bucket so that the table is read sequentially.
            order = np.argsort(block, kind="stable")
            buckets = block.take(order).astype(np.intp)
            sorted_queries = queries.take(order)
            for probe in self._probes:
                starts = offsets[:-1].take(buckets ^ probe)
                sizes = offsets[1:].take(buckets ^ probe) - starts
                for batch in slice_by_size(sizes, _COMPARISONS_AT_ONCE):
                    positions = concat_ranges(starts[batch], sizes[batch])
                    distances = np.bitwise_count(
                        sorted_queries[batch].repeat(sizes[batch])
                        ^ fingerprints.take(positions)
                    )
                    if len(matches := np.flatnonzero(distances <= self._radius)):
                        query_indices = order[batch][
                            sizes[batch].cumsum().searchsorted(matches, "right")
                        ]
                        pairs.append(
                            np.stack([query_indices, entries[positions[matches]]])
                        )
        return np.concatenate(pairs, axis=1)


class ExactIndex:
    """Exact-match fingerprint index, cheaper than a ``HammingIndex`` with radius 0."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._entries = np.argsort(fingerprints)
        self._filed = fingerprints[self._entries]

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return all exact matches, with query indices in row 0 and fingerprint indices in row 1."""
        starts = self._filed.searchsorted(queries)
        hits = np.flatnonzero(self._filed.take(starts, mode="clip") == queries)
        sizes = self._filed.searchsorted(queries[hits], "right") - starts[hits]
        return np.stack(
            [np.repeat(hits, sizes), self._entries[concat_ranges(starts[hits], sizes)]]
        )


def _bit_flip_masks(max_bits: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_bits`` bits of a block."""
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= max_bits]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T.copy()
