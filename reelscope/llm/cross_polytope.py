"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., NeurIPS 2015).

Each vector is randomly rotated and hashed to its nearest signed axis. Three rounds of random sign
flips and a fast Hadamard transform approximate the rotation in O(d log d) instead of O(d^2). Each
table combines several such hashes into one bucket code. Multiprobe adds the next-closest buckets,
which are the most likely to contain the vector's neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from reelscope.llm.arrays import GOLDEN_GAMMA, mix64

ROTATION_ROUNDS = 3
# Shorter vectors are padded because low dimensions allow too few distinct Hadamard rotations.
MIN_WIDTH = 16
FALSE_NEGATIVE_RATE = 5e-5
# Target for the expected number of collisions with unrelated vectors, per vector and table.
TARGET_RANDOM_COLLISIONS = 0.25
# Recall is estimated on TRIAL_PAIRS random pairs, or fewer if that would exceed TRIAL_COMPONENTS.
TRIAL_PAIRS, TRIAL_COMPONENTS = 4000, 1 << 22


def _padded_width(dimensions: int) -> int:
    return max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to columns whose length is a power of two."""
    result, stride = columns.copy(), 1
    while stride < len(result):
        pairs = result.reshape(-1, 2, stride * result.shape[1])
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """LSH with ``tables`` hash tables, each using ``hashes`` hashes and ``probes`` buckets per vector.

    More hashes reduce false positives in larger collections. More tables or probes increase
    recall.
    """

    tables: int = 10
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.tables, self.hashes, self.probes) < 1 or self.probes > MIN_WIDTH:
            raise ValueError(f"counts must be positive, and probes at most {MIN_WIDTH}")

    @classmethod
    def sized_for(
        cls,
        threshold: float,
        dimensions: int,
        num_vectors: int,
        false_negative_rate: float = FALSE_NEGATIVE_RATE,
    ) -> CrossPolytopeLsh:
        """Choose parameters that give roughly ``false_negative_rate`` for pairs at ``threshold``.

        The hash count grows with ``num_vectors`` to limit random collisions, keeping the work per
        vector nearly constant. The table count is then chosen to compensate for the lost recall.
        """
        if not 0 < threshold <= 1 or not 0 < false_negative_rate < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the miss chance in (0, 1)"
            )
        num_buckets = max(num_vectors, 1) * cls.probes**2 / TARGET_RANDOM_COLLISIONS
        single_table = cls(
            tables=1,
            hashes=math.ceil(math.log(num_buckets, 2 * _padded_width(dimensions))),
        )
        table_miss_rate = single_table._miss_rate(threshold, max(dimensions, 2))
        return replace(
            single_table,
            tables=math.ceil(math.log(false_negative_rate, table_miss_rate)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``tables * probes`` distinct bucket codes for each row."""
        num_vectors, dimensions = vectors.shape
        width = _padded_width(dimensions)
        padded = np.zeros((width, num_vectors), np.float32)
        padded[:dimensions] = vectors.T
        shape = (self.tables, self.hashes, ROTATION_ROUNDS, width, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        table_codes = [
            self._probe(padded, table_index, rotations)
            for table_index, rotations in enumerate(signs)
        ]
        return np.hstack(table_codes).view(np.int64)

    def _miss_rate(self, cosine: float, dimensions: int) -> float:
        """Estimate the fraction of pairs at this cosine similarity that share no bucket; never 0 or 1."""
        num_pairs = int(
            np.clip(TRIAL_COMPONENTS // _padded_width(dimensions), 32, TRIAL_PAIRS)
        )
        queries, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, num_pairs, dimensions)
        )
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        orthogonal -= (orthogonal * queries).sum(axis=1, keepdims=True) * queries
        orthogonal *= math.sqrt(1 - cosine**2) / np.linalg.norm(
            orthogonal, axis=1, keepdims=True
        )
        query_buckets = self.buckets(queries)
        neighbour_buckets = self.buckets(cosine * queries + orthogonal)
        num_collisions = np.count_nonzero(
            (query_buckets[:, :, None] == neighbour_buckets[:, None]).any(axis=(1, 2))
        )
        return 1 - np.clip(num_collisions, 1, num_pairs - 1) / num_pairs

    def _probe(
        self, columns: np.ndarray, table_index: int, rotations: np.ndarray
    ) -> np.ndarray:
        """Return each vector's lowest-cost bucket codes for one table.

        An axis costs the squared gap between its absolute projection and the largest one.
        """
        num_vectors = columns.shape[1]
        codes, costs = np.full((num_vectors, 1), table_index, np.uint64), np.zeros(
            (num_vectors, 1), np.float32
        )
        for rotation in rotations:
            rotated = columns
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            projections = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            axis_costs = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2
            codes = mix64(codes[:, :, None] * GOLDEN_GAMMA + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(num_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(values, best_indices, axis=1)
                for values in (codes, costs)
            )
        return codes
