"""A small causal self-attention language model in NumPy.

Windows of symbols pass through one masked attention block and a feed-forward layer, each with a
residual connection. A hierarchical softmax predicts the next symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import sizes_to_offsets, concat_ranges
from tickloom.llm.learning import Adam, RowGradient, Weights, init_weights
from tickloom.llm.tree_softmax import HuffmanTree

# End-of-sequence symbol, also used as padding before the start of a sequence.
END = 0

# Logits are clipped so that the softmax can skip the pass that finds each row's maximum.
_MAX_LOGIT = 30.0
# Batch sizes, in windows, for the forward pass (sized to fit the CPU cache) and for tree scoring.
_ATTENTION_WINDOWS, _SCORING_WINDOWS = 256, 8192
# The mini-batch size is this fraction of all windows seen by the end of the current pass, clipped
# to these bounds. Later batches are therefore larger and less noisy (Smith et al., 2018).
_STEP_SHARE, _STEP_WINDOWS = 1 / 400, (64, 2048)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Windows hold ``context`` symbols and advance by ``stride``. Only the last
    ``stride`` positions make predictions, so each symbol is scored once even when windows overlap.

    With the defaults, one core scores over a million symbols per second.
    """

    context: int = 16
    stride: int = 12
    width: int = 16
    hidden: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise InvalidConfig(
                "the stride must be from 1 to the length of the context"
            )


@dataclass(frozen=True)
class AttentionModel:
    """Scores symbol sequences, passed as a flat array plus sequence offsets."""

    shape: Architecture
    tree: HuffmanTree
    weights: Weights

    @classmethod
    def from_counts(cls, counts: np.ndarray, shape: Architecture) -> "AttentionModel":
        """Create an untrained model that predicts each symbol in proportion to its count."""
        tree = HuffmanTree.from_counts(counts)
        proj_shape = (shape.width, shape.width)
        weights = init_weights(
            seed=1,
            symbols=((len(counts), shape.width), 0.1),
            places=((shape.context, shape.width), 0.1),
            query=(proj_shape, 0.25),
            key=(proj_shape, 0.25),
            value=(proj_shape, 0.25),
            expand=((shape.width, shape.hidden), 0.25),
            contract=((shape.hidden, shape.width), 0.1),
            choices=((len(counts) - 1, shape.width), 0.0),
        )
        return cls(shape, tree, weights)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each sequence."""
        log_probs = np.zeros(len(offsets) - 1)
        stride = self.shape.stride
        for seq_ids, windows, loss_mask in self._batches(
            symbols, offsets, _SCORING_WINDOWS
        ):
            states = np.concatenate(
                [self._forward(chunk)[-1] for chunk in _parts(windows)]
            )
            losses = self.tree.losses(
                self.weights["choices"], states, windows[:, -stride:].ravel()
            )
            window_losses = (losses.reshape(loss_mask.shape) * loss_mask) @ np.ones(
                stride
            )
            log_probs -= np.bincount(seq_ids, window_losses, len(log_probs))
        return log_probs

    def trained(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        start_lr: float,
        end_lr: float,
        symbols_seen: int = 0,
    ) -> "AttentionModel":
        """Return a copy of the model after one pass of gradient descent over the sequences.

        ``symbols_seen`` is the number of symbols the model has already trained on sequentially.
        """
        model = replace(
            self, weights={name: layer.copy() for name, layer in self.weights.items()}
        )
        optimiser, n_processed = Adam(model.weights), 0
        n_windows = (symbols_seen + len(symbols)) / self.shape.stride
        batch_size = int(np.clip(_STEP_SHARE * n_windows, *_STEP_WINDOWS))
        for _, windows, loss_mask in self._batches(symbols, offsets, batch_size):
            lr = start_lr + (end_lr - start_lr) * n_processed / len(symbols)
            optimiser.step(model._gradients(windows, loss_mask), lr)
            n_processed += int(np.count_nonzero(loss_mask))
        return model

    def flat_weights(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([layer.ravel() for layer in self.weights.values()])

    def with_flat_weights(self, vector: np.ndarray) -> "AttentionModel":
        """Return a copy of the model with weights loaded from a ``flat_weights`` vector."""
        split_indices = np.cumsum([layer.size for layer in self.weights.values()])[:-1]
        layers = zip(
            self.weights.items(), np.split(vector.astype(np.float32), split_indices)
        )
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in layers}
        )

    def _batches(
        self, symbols: np.ndarray, offsets: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (sequence ids, windows of ``context + 1`` symbols, loss mask)."""
        stride = self.shape.stride
        window_size = self.shape.context + 1
        lengths = np.diff(offsets)
        # Pad each sequence with a full window of END symbols so no window spans two sequences.
        padded = np.insert(symbols, np.repeat(offsets, window_size), END)
        all_windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)
        window_counts = -(-lengths // stride)
        seq_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
        starts = sizes_to_offsets(lengths + window_size)[seq_ids] + positions + stride
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(seq_ids), batch_size)
        ):
            remaining = lengths[seq_ids[batch]] - positions[batch]
            yield seq_ids[batch], all_windows[starts[batch]], np.arange(
                stride
            ) < remaining[:, None]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        stride = self.shape.stride
        width = self.shape.width
        embeddings = w["symbols"].take(windows[:, :-1], axis=0)
        embeddings += w["places"]
        query_in = embeddings[:, -stride:].reshape(-1, width)
        # With one head, the key and value projections can be applied to the fewer query positions.
        queries = (query_in @ self._affinity()).reshape(-1, stride, width)
        keys = embeddings.swapaxes(1, 2).copy()
        attn_weights = queries @ keys
        np.exp(
            attn_weights.clip(-_MAX_LOGIT, _MAX_LOGIT, out=attn_weights),
            out=attn_weights,
        )
        attn_weights *= self._causal_mask
        attn_weights /= _broadcast_row_sums(attn_weights)
        context = (attn_weights @ embeddings).reshape(-1, width)
        attn_out = context @ w["value"]
        attn_out += query_in
        hidden = attn_out @ w["expand"]
        states = hidden.clip(0, np.inf, out=hidden) @ w["contract"]
        states += attn_out
        return (
            embeddings,
            keys,
            query_in,
            queries,
            attn_weights,
            context,
            attn_out,
            hidden,
            states,
        )

    def _gradients(self, windows: np.ndarray, loss_mask: np.ndarray) -> dict:
        """Compute gradients of the mean loss over the predictions selected by ``loss_mask``.

        The embedding and tree softmax gradients are sparse: they hold only the rows that were used.
        """
        caches = [self._forward(chunk) for chunk in _parts(windows)]
        states = np.concatenate([cache[-1] for cache in caches])
        targets = windows[:, -self.shape.stride :].ravel()
        d_states, d_choices = self.tree.gradients(
            self.weights["choices"], states, targets, np.flatnonzero(loss_mask)
        )
        d_state_chunks = _parts(d_states.reshape(len(windows), -1))
        chunk_grads = [
            self._backward(*args) for args in zip(caches, d_state_chunks, strict=True)
        ]
        d_symbols = RowGradient.of_lookups(
            _parts(windows[:, :-1]), [g.pop("read") for g in chunk_grads]
        )
        n_targets = int(np.count_nonzero(loss_mask))
        gradients = {
            name: sum(g[name] for g in chunk_grads) / n_targets
            for name in chunk_grads[0]
        }
        d_affinity = gradients.pop("affinity") / self.shape.width**0.5
        return gradients | {
            "symbols": RowGradient(d_symbols.rows, d_symbols.values / n_targets),
            "query": d_affinity @ self.weights["key"],
            "key": d_affinity.T @ self.weights["query"],
            "choices": RowGradient(d_choices.rows, d_choices.values / n_targets),
        }

    def _backward(self, cache: tuple[np.ndarray, ...], d_states: np.ndarray) -> Weights:
        w = self.weights
        stride = self.shape.stride
        width = self.shape.width
        (
            embeddings,
            keys,
            query_in,
            queries,
            attn_weights,
            context,
            attn_out,
            hidden,
            _,
        ) = cache
        d_states = d_states.reshape(-1, width)
        d_hidden = d_states @ w["contract"].T.copy()
        d_hidden *= hidden > 0
        d_attn_out = d_hidden @ w["expand"].T.copy()
        d_attn_out += d_states
        d_context = (d_attn_out @ w["value"].T.copy()).reshape(-1, stride, width)
        d_scores = d_context @ keys
        d_scores -= _broadcast_row_sums(attn_weights * d_scores)
        d_scores *= attn_weights
        d_queries = (d_scores @ embeddings).reshape(-1, width)
        d_embeddings = attn_weights.swapaxes(1, 2) @ d_context
        d_embeddings += d_scores.swapaxes(1, 2) @ queries
        d_query_in = d_queries @ self._affinity().T.copy()
        d_query_in += d_attn_out
        d_embeddings[:, -stride:] += d_query_in.reshape(-1, stride, width)
        return {
            "read": d_embeddings,
            "places": d_embeddings.sum(axis=0),
            "affinity": query_in.T @ d_queries,
            "value": context.T @ d_attn_out,
            "expand": attn_out.T @ d_hidden,
            "contract": hidden.T @ d_states,
        }

    def _affinity(self) -> np.ndarray:
        return self.weights["query"] @ self.weights["key"].T / self.shape.width**0.5

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.tri(self.shape.context, dtype=np.float32)[-self.shape.stride :]


def _parts(windows: np.ndarray) -> list[np.ndarray]:
    starts = range(0, len(windows), _ATTENTION_WINDOWS)
    return [windows[start : start + _ATTENTION_WINDOWS] for start in starts]


def _broadcast_row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums broadcast to the input shape. A matmul is fastest for rows this short."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones((width, width), values.dtype)).reshape(
        values.shape
    )
