"""Hierarchical softmax over a Huffman tree, with a binary logistic classifier at each node.

Probabilities sum to exactly 1, but scoring a symbol takes about one dot product per bit of its code
instead of one per vocabulary entry. Predictions with the same target share a path, so they are
batched into blocks, each evaluated with one matrix multiplication.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickloom.llm.batches import sizes_to_offsets, concat_ranges
from tickloom.llm.learning import RowGradient

# Probabilities are clipped to at least 1 / _MAX_ODDS to keep losses finite.
_MAX_ODDS = 1e300
_MAX_BLOCK_ROWS = 128


@dataclass(frozen=True)
class HuffmanTree:
    """Symbol paths as flat arrays of ``nodes`` and branch ``signs``, with offsets in ``bounds``."""

    bounds: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HuffmanTree":
        """Build the tree from the positive counts of two or more symbols."""
        heap = [
            (count, symbol, [symbol]) for symbol, count in enumerate(counts.tolist())
        ]
        heapq.heapify(heap)
        paths, log_odds = [[] for _ in heap], []
        for node in range(len(counts) - 1):
            (left_count, key, left), (right_count, _, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            for sign, symbols in ((1, left), (-1, right)):
                for symbol in symbols:
                    paths[symbol] += (node, sign)
            log_odds.append(np.log(left_count / right_count))
            heapq.heappush(heap, (left_count + right_count, key, left + right))
        steps = np.concatenate(paths)
        bounds = sizes_to_offsets([len(path) // 2 for path in paths])
        nodes = steps[::2].astype(np.int32)
        signs = steps[1::2].astype(np.float32)
        return cls(bounds, nodes, signs, np.array(log_odds, np.float32))

    def losses(
        self, weights: np.ndarray, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's negative log-likelihood. ``weights`` has one row per node."""
        slots, blocks = self._blocks(states, targets, np.arange(len(targets)))
        inverse_probs = []
        for steps, block in blocks:
            nodes = self.nodes[steps]
            neg_signs = -self.signs[steps, None]
            factors = (neg_signs * weights.take(nodes, axis=0)) @ block.swapaxes(1, 2)
            factors += neg_signs * self.log_odds[nodes, None]
            np.exp(factors, out=factors)
            factors += 1
            inverse_probs.append(factors.prod(axis=1, dtype=np.float64).ravel())
        return np.log(np.minimum(np.concatenate(inverse_probs)[slots], _MAX_ODDS))

    def gradients(
        self,
        weights: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
        active_rows: np.ndarray,
    ) -> tuple[np.ndarray, RowGradient]:
        """Return the state and weight gradients of the loss summed over ``active_rows``."""
        # The per-node loss has the derivative (tanh(logit / 2) - sign) / 2, which cannot overflow.
        slots, blocks = self._blocks(states / 2, targets, active_rows)
        d_blocks, d_paths, visited_nodes = [], [], []
        for steps, half_states in blocks:
            nodes = self.nodes[steps]
            path_weights = weights.take(nodes, axis=0)
            grads = path_weights @ half_states.swapaxes(1, 2)
            grads += self.log_odds[nodes, None] / 2
            np.tanh(grads, out=grads)
            grads -= self.signs[steps, None]
            d_blocks.append(
                (grads.swapaxes(1, 2) @ (path_weights / 2)).reshape(-1, states.shape[1])
            )
            d_paths.append((grads @ half_states).reshape(steps.size, -1))
            visited_nodes.append(nodes.ravel())
        d_slots = np.concatenate([*d_blocks, np.zeros_like(states[:1])])
        return d_slots.take(slots, axis=0), RowGradient.of_lookups(
            visited_nodes, d_paths
        )

    def _blocks(
        self, states: np.ndarray, targets: np.ndarray, active_rows: np.ndarray
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return each row's slot (-1 if inactive) and, per depth, path indices and state blocks.

        Symbols at the same depth have similar frequencies, so they share a block size. Unused slots
        are zero-padded.
        """
        by_depth, ranks = self._depth_order
        keys = ranks.take(targets.take(active_rows))
        counts = np.bincount(keys)
        symbols = by_depth[np.flatnonzero(counts)]
        counts = counts[counts > 0]
        depths, depth_starts, n_symbols = np.unique(
            self.bounds[symbols + 1] - self.bounds[symbols],
            return_index=True,
            return_counts=True,
        )
        sizes = np.minimum(
            -(-np.add.reduceat(counts, depth_starts) // n_symbols), _MAX_BLOCK_ROWS
        )
        n_blocks = -(-counts // np.repeat(sizes, n_symbols))
        offsets = sizes_to_offsets(n_blocks * np.repeat(sizes, n_symbols))
        rows = active_rows.take(np.argsort(keys, kind="stable"))
        used_slots = concat_ranges(offsets[:-1], counts)
        slots = np.full(len(states), -1)
        slot_to_row = np.full(offsets[-1], -1)
        slots[rows], slot_to_row[used_slots] = used_slots, rows
        padded = np.concatenate([states, np.zeros_like(states[:1])])

        def iter_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for depth, size, start, stop in zip(
                depths, sizes, depth_starts, depth_starts + n_symbols
            ):
                block_symbols = np.repeat(symbols[start:stop], n_blocks[start:stop])
                block_rows = slot_to_row[offsets[start] : offsets[stop]].reshape(
                    len(block_symbols), size
                )
                yield self.bounds[block_symbols, None] + np.arange(depth), padded.take(
                    block_rows, axis=0
                )

        return slots, iter_blocks()

    @cached_property
    def _depth_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbols sorted by path length, and each symbol's rank in that order."""
        order = np.argsort(np.diff(self.bounds), kind="stable")
        return order, np.argsort(order).astype(np.min_scalar_type(len(order)))
