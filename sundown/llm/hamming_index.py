"""Binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into keys for multiple hash tables."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from sundown.llm.vectors import normalize_rows

PRINCIPAL_COMPONENTS = 64
ROTATION_STEPS = 20
VECTORS_PER_BUCKET = 256
KEY_BITS = (8, 31)
MAX_TABLES_PER_BIT = 16
CALIBRATION_PAIRS = 8192


@dataclass(frozen=True)
class HammingIndex:
    """A multi-table hash index over the sign bits of ``(unit_vector - centre) @ projection``.

    Table ``t`` is keyed by the ``t``-th slice of ``key_bits`` bits. Two vectors are a candidate pair if they share a
    key in any table and the Hamming distance between their codes is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        similarity: float,
        target_recall: float,
        seed: int = 0,
    ) -> Self:
        """Fit an index that reaches ``target_recall`` on calibration pairs with exactly the given cosine ``similarity``.

        Key length grows with ``num_vectors`` to keep buckets small. Tables are added until the target is met, with each
        rotation supplying the bits for several. If that takes too many tables, the keys are shortened. Rotations
        overfit their training vectors, so the calibration pairs come from the held-out half of the sample.
        """
        rng = np.random.default_rng(seed)
        unit_vectors = normalize_rows(sample)
        centre = unit_vectors.mean(axis=0)
        projection_iter = _iter_itq_projections(unit_vectors[1::2] - centre, rng)
        left, right = (
            side - centre
            for side in _generate_calibration_pairs(unit_vectors[::2], similarity, rng)
        )
        projections = []
        bit_diffs = np.zeros((CALIBRATION_PAIRS, 0), bool)
        key_bits = int(
            np.clip(math.ceil(math.log2(num_vectors / VECTORS_PER_BUCKET)), *KEY_BITS)
        )
        num_tables = 0
        matched = np.zeros(CALIBRATION_PAIRS, bool)
        while matched.mean() < target_recall:
            if num_tables > MAX_TABLES_PER_BIT * key_bits:
                key_bits = key_bits - 1
                num_tables = 0
                matched = np.zeros(CALIBRATION_PAIRS, bool)
            while bit_diffs.shape[1] < (num_tables + 1) * key_bits:
                projections.append(next(projection_iter))
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        (left @ projections[-1] > 0) != (right @ projections[-1] > 0),
                    ]
                )
            matched |= ~bit_diffs[
                :, num_tables * key_bits : (num_tables + 1) * key_bits
            ].any(axis=1)
            num_tables += 1
        return cls(
            centre,
            np.hstack(projections),
            num_tables,
            key_bits,
            int(bit_diffs.sum(axis=1).max()),
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes, zero-padded to a multiple of 64 bits."""
        bits = (normalize_rows(vectors) - self.centre) @ self.projection > 0
        return np.packbits(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(codes, axis=1)[:, : self.tables * self.key_bits]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return distances <= self.radius


def _iter_itq_projections(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield PCA projections rotated to minimise quantisation error, each from a new random initialisation."""
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -PRINCIPAL_COMPONENTS:
    ]
    reduced = centred @ components
    while True:
        rotation = np.linalg.qr(rng.standard_normal((reduced.shape[1],) * 2)).Q
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
            rotation = u @ vt
        yield components @ rotation


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, similarity: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Pair sampled unit vectors with copies rotated roughly towards other samples, to a given cosine ``similarity``."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, CALIBRATION_PAIRS))
    ]
    targets = targets + 0.1 * normalize_rows(rng.standard_normal(anchors.shape))
    orthogonal = normalize_rows(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, similarity * anchors + math.sqrt(1 - similarity**2) * orthogonal
