"""Query-aware LSH (QALSH) with collision counting over a vector block (after Huang et al., 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a query
if it falls in the window centred on the query's projection. Widening the windows simulates a larger
radius (virtual rehashing), and only vectors that reach the collision threshold are scored exactly.

Maximum inner product search is reduced to nearest neighbour search by scaling the vectors into the
unit ball and appending a coordinate that gives them unit norm (Neyshabur and Srebro, 2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Maximum number of runs (contiguous buckets) per sorted array. Windows expand to run boundaries.
_RUNS = 128
_QUERY_BATCH_SIZE = 128
_MIN_RADIUS = 1e-3

# The initial radius is this many growth steps below the k-th distance in a small pilot sample.
_HEAD_START = 2
_PILOTS_PER_NEIGHBOUR = 8


@dataclass(frozen=True)
class CollisionHashing:
    """LSH parameters that trade off recall against search cost.

    Attributes:
        projections: Number of random projections. Higher values leave fewer candidates to verify.
        reach: Window half-width, as a multiple of the search radius.
        growth: Maximum factor by which the radius grows in each rehashing round.
        miss_rate: Probability that a vector exactly at the radius misses the collision threshold.
            Closer vectors are missed less often, so recall exceeds 1 - miss_rate on any data.
        seed: Random seed for the projections.
    """

    projections: int = 256
    reach: float = 1.4
    growth: float = 1.1
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        normal = NormalDist()
        prob = 2 * normal.cdf(self.reach) - 1
        stddev = math.sqrt(self.projections * prob * (1 - prob))
        return max(
            1, round(self.projections * prob + normal.inv_cdf(self.miss_rate) * stddev)
        )


class CollisionIndex:
    """Index of sorted projections over a block of non-zero vectors with distinct ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: CollisionHashing):
        self._ids = ids
        self._vectors = vectors
        self._hashing = hashing
        count, dimensions = vectors.shape
        norms = _norms(vectors)
        self._scale = norms.max()
        lifted = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        rng = np.random.default_rng(hashing.seed)
        self._directions = rng.standard_normal((hashing.projections, dimensions + 1))
        self._pilots = rng.permutation(count)

        run_length = math.ceil(count / _RUNS)
        starts = np.arange(0, count, run_length)
        ends = np.minimum(starts + run_length, count) - 1
        self._arrays = []
        for values in self._directions @ lifted.T:
            order = np.argsort(values)
            # After cumsum, row r is a bitmap of the first r runs, so a window is an XOR of two rows.
            bitmaps = np.zeros((len(starts) + 1, math.ceil(count / 64)), np.uint64)
            cells = (np.arange(count) // run_length + 1) * bitmaps.shape[
                1
            ] + order // 64
            np.add.at(
                bitmaps.reshape(-1),
                cells,
                np.uint64(1) << (order % 64).astype(np.uint64),
            )
            self._arrays.append(
                (values[order[starts]], values[order[ends]], bitmaps.cumsum(0))
            )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's approximate top-k ids and exact inner products, excluding itself."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for scores in self.verified_scores(query_ids[batch], queries[batch], k):
                candidates = np.flatnonzero(scores > -np.inf)
                top_k = candidates[
                    np.lexsort((self._ids[candidates], -scores[candidates]))[:k]
                ]
                yield self._ids[top_k], scores[top_k]

    def verified_scores(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a (queries, vectors) matrix of inner products, with -inf for unverified pairs.

        Each query's windows grow until `k` verified vectors lie within the search radius.
        """
        norms = _norms(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        unverified = query_ids[:, None] != self._ids
        sample = self._vectors[self._pilots[: _PILOTS_PER_NEIGHBOUR * k]]
        scale = np.minimum(self._kth_distance(queries @ sample.T, norms, k), 2)
        radii = np.maximum(scale / self._hashing.growth**_HEAD_START, _MIN_RADIUS)

        active = np.arange(len(queries))
        while len(active):
            windows = self._windows(
                centres[:, active], self._hashing.reach * radii[active]
            )
            frequent = (
                _count_bits_by_position(windows, len(self._ids))
                >= self._hashing.threshold
            )
            for query, indices in zip(
                active, map(np.flatnonzero, frequent & unverified[active])
            ):
                scores[query, indices] = (self._vectors[indices] * queries[query]).sum(
                    axis=1
                )
                unverified[query, indices] = False
            kth_distances = self._kth_distance(scores[active], norms[active], k)
            unfinished = (kth_distances > radii[active]) & unverified[active].any(
                axis=1
            )
            radii[active] = np.minimum(
                radii[active] * self._hashing.growth, kth_distances
            )
            active = active[unfinished]
        return scores

    def _windows(
        self, centres: np.ndarray, half_widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each projection, yield bitmaps of the vectors in each query's window."""
        for centre, (run_mins, run_maxes, prefix_bitmaps) in zip(centres, self._arrays):
            start = run_maxes.searchsorted(centre - half_widths)
            stop = run_mins.searchsorted(centre + half_widths, side="right")
            yield prefix_bitmaps.take(stop, axis=0) ^ prefix_bitmaps.take(start, axis=0)

    def _kth_distance(
        self, scores: np.ndarray, norms: np.ndarray, k: int
    ) -> np.ndarray:
        """Convert each row's k-th largest score to a unit-sphere distance, or inf if it has none."""
        if scores.shape[1] < k:
            return np.full(len(scores), np.inf)
        cosines = np.partition(scores, -k, axis=1)[:, -k] / norms / self._scale
        return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _count_bits_by_position(bitmaps: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Compute the positional popcount of the bitmaps, 64 bits at a time, with carry-save adders."""
    by_weight: list[list[np.ndarray]] = [[] for _ in range(16)]
    for carry in bitmaps:
        for pending in by_weight:
            if len(pending) < 2:
                pending.append(carry)
                break
            left, right = pending
            partial_sum = left ^ right
            pending[:], carry = [
                partial_sum ^ carry
            ], left & right | partial_sum & carry
    return sum(
        np.unpackbits(bits.view(np.uint8), axis=1, count=width, bitorder="little")
        * np.uint16(2**weight)
        for weight, pending in enumerate(by_weight)
        for bits in pending
    )
