"""Iterative quantisation (Gong and Lazebnik, 2011) of vectors into binary codes, banded for Hamming search."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from milepost.llm.kernels.arrays import flatten_lists, parent_indices

_ROTATION_BITS = 64
_ITERATIONS = 25
_MAX_TABLES = 128


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision, avoiding overflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).tiny
    matrix = matrix.astype(np.float64)
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True), tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), tiny)


def to_normalized_matrix(vectors: pa.Array, n_columns: int) -> np.ndarray:
    """Convert vectors to a matrix with ``n_columns`` columns and unit-norm rows.

    Shorter vectors are zero-padded and longer ones wrap around and are summed, which keeps similar vectors close.
    """
    values, offsets = flatten_lists(vectors)
    rows = parent_indices(np.diff(offsets))
    flat_indices = (
        rows * n_columns + (np.arange(len(values)) - offsets[rows]) % n_columns
    )
    return normalize_rows(
        np.bincount(flat_indices, values, len(vectors) * n_columns).reshape(
            -1, n_columns
        )
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the binary quantisation error of centred points, from a random start."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes made up of ``n_tables`` equal-width bands.

    Codes of similar vectors are expected to be within Hamming distance ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    n_tables: int
    radius: int

    def encode(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code packed into 64-bit words, and its bands as integer keys."""
        bits = (
            to_normalized_matrix(vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        band_bits = bits.shape[1] // self.n_tables
        band_keys = bits.reshape(len(bits), self.n_tables, band_bits) @ (
            1 << np.arange(band_bits)
        )
        padded = np.zeros((len(bits), bits.shape[1] // 64 * 64 + 64), bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view(np.int64), band_keys


def _synthesize_neighbours(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour at similarity ``cosine`` for each unit vector by rotating it roughly toward another."""
    directions = normalize_rows(
        rng.permutation(points) - points
    ) + 0.1 * normalize_rows(rng.standard_normal(points.shape))
    directions = normalize_rows(
        directions - points * (directions * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * directions


def fit_quantiser(
    sample: np.ndarray, band_bits: int, cosine: float, recall: float
) -> Quantiser:
    """Fit a quantiser with enough hash tables to reach the target ``recall`` for pairs at similarity ``cosine``.

    Half of the unit vectors in ``sample`` are used to train as many rotations as the code needs. The other half are
    paired with synthetic neighbours to estimate recall. If ``_MAX_TABLES`` tables are not enough, the band width is
    reduced. A zero-width band puts all vectors in one bucket, so the target is always reached.
    """
    rng = np.random.default_rng(0)
    training, holdout = sample[::2], sample[1::2]
    mean = training.mean(axis=0)
    _, axes = np.linalg.eigh((training - mean).T @ (training - mean))
    axes = axes[:, -_ROTATION_BITS:]
    points = (training - mean) @ axes
    pairs = np.stack([holdout, _synthesize_neighbours(holdout, cosine, rng)]) - mean

    projection = np.empty((len(mean), 0))
    flipped = np.empty((len(holdout), 0), bool)
    for width in range(band_bits, 0, -1):
        matched = np.zeros(len(holdout), bool)
        for n_tables in range(1, _MAX_TABLES + 1):
            n_bits = n_tables * width
            while projection.shape[1] < n_bits:
                rotated = axes @ learn_rotation(points, rng)
                projection = np.hstack([projection, rotated])
                flipped = np.hstack([flipped, np.not_equal(*(pairs @ rotated > 0))])
            matched |= ~flipped[:, n_bits - width : n_bits].any(axis=1)
            # Count one extra miss to avoid overestimating recall on a small holdout set.
            if matched.sum() >= recall * (len(holdout) + 1):
                return Quantiser(
                    mean,
                    projection[:, :n_bits],
                    n_tables,
                    int(flipped[:, :n_bits].sum(axis=1).max()),
                )
    return Quantiser(mean, projection[:, :0], 1, 0)
