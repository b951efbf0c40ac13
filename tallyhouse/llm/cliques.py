"""Clique detection that avoids pairwise comparisons within large groups of near-duplicates.

Vectors within half the threshold angle of a centroid are all within the threshold angle of each other, so such a
*clique* only needs to be counted. Centroids come from a bounded sample, and their choice does not affect the edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CliqueCentres:
    """Unit-norm centroids indexed by clique ID. They may have different dimensions."""

    vectors: list[np.ndarray]
    min_cosine: float

    @classmethod
    def among(
        cls, samples: list[np.ndarray], min_cosine: float, min_members: float
    ) -> CliqueCentres:
        """Find centroids of groups with at least ``min_members`` in each matrix of unit vectors, largest first."""
        centroids = []
        for unit_vectors in samples:
            is_similar = unit_vectors @ unit_vectors.T >= min_cosine
            while (
                member_mask := is_similar[is_similar.sum(axis=1).argmax()].copy()
            ).sum() >= min_members:
                mean = unit_vectors[member_mask].mean(axis=0)
                centroids.append(mean / np.linalg.norm(mean))
                is_similar[:, member_mask] = False
        return cls(centroids, min_cosine)

    def cliques_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the clique ID of each unit vector, or -1 if it is not in a clique."""
        clique_ids = [
            index
            for index, centroid in enumerate(self.vectors)
            if len(centroid) == unit_vectors.shape[1]
        ]
        half_angle_cosine = np.full(
            len(unit_vectors), math.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_MARGIN
        )
        cosines = np.stack(
            [
                half_angle_cosine,
                *(unit_vectors @ self.vectors[index] for index in clique_ids),
            ]
        )
        return np.array([-1, *clique_ids])[cosines.argmax(axis=0)]
