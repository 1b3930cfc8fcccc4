"""Binary quantization of unit vectors with unbiased inner product estimates.

Each vector is randomly rotated and stored as sign bits plus a correction factor: the cosine
between the rotated vector and its sign vector. Rotating the signs back and dividing by that factor
reconstructs the vector with zero-mean error of known variance (RaBitQ; Gao and Long, 2024). Each
vector is encoded under two independent rotations. The first code of one vector and the second of
another give an unbiased estimate of their inner product without needing the original vectors.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np

MIN_CODE_BITS = 256


@dataclass(frozen=True)
class Codes:
    """A batch of same-dimension vectors, each stored as two bit-packed codes and their factors."""

    dimensions: int
    signs: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        """Encode a matrix whose rows are unit vectors."""
        rotated = np.stack(
            [vectors @ rotation.T for rotation in _random_rotations(vectors.shape[1])],
            axis=1,
        )
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(rotated.shape[2])
        signs = np.packbits(rotated.reshape(len(vectors), -1) > 0, axis=1)
        return cls(vectors.shape[1], signs, factors.astype(np.float32))

    def __getitem__(self, rows: np.ndarray) -> "Codes":
        return Codes(self.dimensions, self.signs[rows], self.factors[rows])

    def estimates(self, others: "Codes") -> np.ndarray:
        """Estimate the pairwise inner products between these vectors and ``others``."""
        return self._restored(0) @ others._restored(1).T

    def margins(self, others: "Codes", cosine: float, miss_prob: float) -> np.ndarray:
        """Return a per-vector bound on how far estimates can fall below a true ``cosine``.

        The bound is exceeded with probability at most ``miss_prob``. The error has an approximately
        normal term from each code, plus a product term whose heavier tail needs Bernstein's bound.
        """
        self_var = self._variances(0)
        other_var = others._variances(1).max()
        variance = (self_var + other_var) * (
            1 - cosine**2
        ) + self.dimensions * self_var * other_var
        neg_log_prob = -math.log(miss_prob)
        return np.sqrt(2 * neg_log_prob * variance) + neg_log_prob * np.sqrt(
            self_var * other_var
        )

    def band_keys(self, num_bands: int, width: int) -> np.ndarray:
        """Return an integer LSH key per vector and band, built from ``width`` sampled code bits."""
        bits = np.unpackbits(self.signs, axis=1)
        bit_indices = np.random.RandomState(width).randint(
            bits.shape[1], size=(num_bands, width)
        )
        return bits[:, bit_indices] @ (1 << np.arange(width))

    def _restored(self, code_index: int) -> np.ndarray:
        rotation = _random_rotations(self.dimensions)[code_index]
        bits = np.unpackbits(np.hsplit(self.signs, 2)[code_index], axis=1).astype(
            np.float32
        )
        return (
            (2 * bits - 1)
            @ rotation
            / (math.sqrt(len(rotation)) * self.factors[:, [code_index]])
        )

    def _variances(self, code_index: int) -> np.ndarray:
        squared_factors = np.minimum(self.factors[:, code_index].astype(float) ** 2, 1)
        return (
            (1 - squared_factors) / squared_factors / (_code_bits(self.dimensions) - 1)
        )


@lru_cache(maxsize=1_024)
def bands_needed(dimensions: int, width: int, cosine: float, miss_prob: float) -> int:
    """Return the fewest LSH bands with a false negative rate within ``miss_prob`` at ``cosine``.

    All bands sample the same bits, so the probability is summed over all Hamming distances.
    """
    num_bits = 2 * _code_bits(dimensions)
    flip_prob = math.acos(cosine) / math.pi
    distance_pmf = np.ones(1)
    for _ in range(num_bits):
        distance_pmf = np.convolve(distance_pmf, [1 - flip_prob, flip_prob])
    band_miss_probs = 1 - np.linspace(1, 0, num_bits + 1) ** width
    return next(
        bands
        for bands in count(1)
        if distance_pmf @ band_miss_probs**bands <= miss_prob
    )


def _code_bits(dimensions: int) -> int:
    return max(MIN_CODE_BITS, 8 * math.ceil(dimensions / 8))


@lru_cache(maxsize=8)
def _random_rotations(dimensions: int) -> tuple[np.ndarray, ...]:
    """Return two uniformly random rotations for vectors zero-padded to the code length."""
    noise = np.random.RandomState(dimensions).normal(
        size=(2, _code_bits(dimensions), dimensions)
    )
    qr_factors = map(np.linalg.qr, noise)
    return tuple((q * np.sign(np.diag(r))).astype(np.float32) for q, r in qr_factors)
