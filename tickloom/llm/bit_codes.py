"""Binary vector quantization with an error bound on inner products (RaBitQ; Gao and Long, 2024).

Each vector is decomposed into its nearest centroid and a residual. The residual is randomly rotated
and stored as one sign bit per dimension, along with two scalars: ``scale`` makes the product of the
bits and a rotated query an unbiased estimate, and ``slack`` is an upper bound on that estimate's
standard deviation for a unit-norm query.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import to_bytes_and_offsets, to_struct_array

CODE_SCHEMA = "cell long, bits binary, scale double, slack double"

_WORD_BITS = 64
_MIXING_STEPS = 3


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer for fixed-dimension vectors, given ``centroids`` and a rotation ``seed``."""

    centroids: np.ndarray
    seed: int = 0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, seed: int = 0, n_iter: int = 10
    ) -> "Quantizer":
        """Fit up to ``n_cells`` centroids with Lloyd's k-means, initialised from the first rows."""
        centroids = sample[:n_cells].copy()
        for _ in range(n_iter):
            assignments = cls(centroids).cells(sample)
            for cell in np.unique(assignments):
                centroids[cell] = sample[assignments == cell].mean(axis=0)
        return cls(centroids, seed)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid."""
        return (
            2 * vectors @ self.centroids.T - (self.centroids**2).sum(axis=1)
        ).argmax(axis=1)

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Pad the vectors to a multiple of the word size and apply a random orthogonal transform.

        Alternating sign flips and Hartley transforms mixes coordinates like a dense matrix would,
        but works in any dimension without storing the matrix.
        """
        rng = np.random.default_rng(self.seed)
        vectors = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % _WORD_BITS)])
        for signs in rng.choice([-1.0, 1.0], (_MIXING_STEPS, vectors.shape[1])):
            spectrum = np.fft.fft(vectors * signs, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        return vectors

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Encode vectors as ``CODE_SCHEMA`` structs; exact for a vector equal to its centroid."""
        cell = self.cells(vectors)
        residuals = self.rotated(vectors - self.centroids[cell])
        dim = residuals.shape[1]
        squared_norms = (residuals**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(residuals).sum(axis=1), np.finfo(float).tiny
        )
        stddev_bound = np.sqrt(
            np.maximum(dim * scale**2 - squared_norms, 0) / (dim - 1)
        )
        packed = pa.py_buffer(np.packbits(residuals > 0))
        bits = pa.Array.from_buffers(pa.binary(dim // 8), len(vectors), [None, packed])
        return to_struct_array(
            cell=cell, bits=bits.cast(pa.binary()), scale=scale, slack=stddev_bound
        )


class InnerProductEstimator:
    """Estimates inner products between queries and quantized vectors, using only their codes."""

    def __init__(self, quantizer: Quantizer, queries: np.ndarray) -> None:
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        self._rotated = np.hstack([quantizer.rotated(queries), norms]).T
        self._with_centroids = quantizer.centroids @ queries.T

    def estimates(self, codes: pa.RecordBatch, n_stddevs: float = 0.0) -> np.ndarray:
        """Return a (codes, queries) matrix of estimates plus ``n_stddevs`` standard deviations."""
        bits = np.unpackbits(to_bytes_and_offsets(codes["bits"])[0]).reshape(
            len(codes), -1
        )
        scale, stddev_bound = (
            codes[name].to_numpy()[:, None] for name in ("scale", "slack")
        )
        products = (
            np.hstack([np.where(bits, scale, -scale), n_stddevs * stddev_bound])
            @ self._rotated
        )
        products += self._with_centroids[codes["cell"].to_numpy()]
        return products
