"""Generate candidate pairs of unit vectors from sorted random projections.

Based on Huang, Feng, Zhang, Fang and Ng, "Query-aware locality-sensitive hashing" (VLDB 2015).
Under a Gaussian projection, the difference between two vectors is normally distributed with a
standard deviation equal to their distance. A close pair therefore falls within a window centred on
either vector in most projections, and a distant pair in few.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width, as a multiple of the distance between a pair at the similarity threshold.
_REACH = 1.5
_QUERIES_PER_BLOCK = 128


@dataclass(frozen=True)
class CollisionTest:
    """A pair is a candidate if it is within ``reach`` in at least ``required`` projections."""

    projections: int
    reach: float
    required: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, projections: int, miss_rate: float
    ) -> "CollisionTest":
        """Return the strictest test that misses at most ``miss_rate`` of pairs at the threshold."""
        p_collision = math.erf(_REACH / math.sqrt(2))
        binomial_pmf = (
            math.comb(projections, n)
            * p_collision**n
            * (1 - p_collision) ** (projections - n)
            for n in range(projections)
        )
        required = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
        return cls(projections, _REACH * math.sqrt(2 - 2 * min_cosine), required)

    def candidates(
        self, queries: np.ndarray, points: np.ndarray, seed: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and a query-by-point candidate mask for each block of queries.

        Supports up to 65,535 points.
        """
        directions = np.random.default_rng(seed).normal(
            size=(self.projections, points.shape[1])
        )
        values = directions @ points.T
        centres = directions @ queries.T
        order = values.argsort(axis=1)
        sorted_values = np.take_along_axis(values, order, 1)
        ranks = order.argsort(axis=1).astype(np.uint16)
        lows, highs = (
            np.array(
                [row.searchsorted(bound) for row, bound in zip(sorted_values, bounds)],
                np.uint16,
            )
            for bounds in (centres - self.reach, centres + self.reach)
        )
        for start in range(0, len(queries), _QUERIES_PER_BLOCK):
            block = np.arange(start, min(start + _QUERIES_PER_BLOCK, len(queries)))
            collisions = np.zeros(
                (len(block), len(points)), np.min_scalar_type(self.projections)
            )
            for rank, low, high in zip(
                ranks, lows[:, block, None], highs[:, block, None]
            ):
                # Unsigned subtraction wraps ranks below the window around to large values.
                collisions += (rank - low < high - low).view(np.uint8)
            yield block, collisions >= self.required
