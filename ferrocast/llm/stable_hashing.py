"""Gaussian (2-stable) multi-probe LSH for inner-product search, with query-directed probing (Lv et al., 2007)."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Search bounds for the bucket width, assuming vectors on the unit sphere.
_NARROWEST, _WIDEST = 1e-3, 1e3


def _perturbation_sets(hashes: int, num_sets: int) -> np.ndarray:
    """Return the ``num_sets`` most likely perturbation sets as 0/1 rows over the bucket boundaries, nearest first.

    Sets are popped from a min-heap in order of expected squared distance. The two boundaries of a hash
    have mirrored ranks, and no valid set crosses both.
    """
    rank = np.arange(1, hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_scores = np.r_[near_scores, (1 - rank / (hashes + 1) + near_scores)[::-1]]
    sets, heap = [()], [(expected_scores[0], (0,))]
    while heap and len(sets) < num_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            sets.append(boundaries)
        if boundaries[-1] + 1 < 2 * hashes:
            for prefix in (boundaries[:-1], boundaries):
                successor = (*prefix, boundaries[-1] + 1)
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [np.isin(np.arange(2 * hashes), boundaries) for boundaries in sets], np.int64
    )


@dataclass(frozen=True)
class StableHashes:
    """The hash functions floor((a . x) / width + b) and probing parameters for all LSH tables.

    Items are divided by ``longest`` (the maximum norm) and mapped onto the unit sphere with an extra coordinate,
    and queries are normalised. A larger inner product then corresponds to a smaller Euclidean distance.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    probes: int
    longest: float
    width: float = _WIDEST

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        tables: int,
        hashes: int,
        probes: int,
        seed: int,
    ) -> StableHashes:
        rng = np.random.default_rng(seed)
        return cls(
            directions=rng.standard_normal((dimensions + 1, tables * hashes)),
            # The integer part keeps bucket keys distinct across tables even when all their hash values match.
            shifts=rng.uniform(1, 2, (tables, hashes)),
            multipliers=rng.integers(-(2**63), 2**63, (tables, hashes)),
            perturbations=_perturbation_sets(hashes, 1 + 3 * probes // tables),
            probes=probes,
            longest=max_norm,
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions / self.width).reshape(
            -1, *self.shifts.shape
        ) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(axis=2)

    def item_keys(self, items: np.ndarray) -> np.ndarray:
        """Return each item's bucket key in each table."""
        scaled = items / self.longest
        augmented = np.c_[scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        return self._keys(self._positions(augmented))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most likely first.

        Buckets are scored by the sum of squared distances from the query to the boundaries crossed to
        reach them. A bucket with a lower score is more likely to contain a neighbour.
        """
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        positions = self._positions(np.c_[unit_queries, np.zeros(len(queries))])
        boundary_distances = np.concatenate([positions % 1, 1 - positions % 1], axis=2)
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        boundary_order = boundary_distances.argsort(axis=2)
        scores = np.take_along_axis(
            boundary_distances, boundary_order, 2
        ) ** 2 @ self.perturbations.T.astype(float)
        keys = (
            self._keys(positions)[..., None]
            + np.take_along_axis(key_deltas, boundary_order, 2) @ self.perturbations.T
        )
        probe_indices = scores.reshape(len(queries), -1).argsort(axis=1)[
            :, : self.probes
        ]
        return np.take_along_axis(keys.reshape(len(queries), -1), probe_indices, 1)

    def tuned(
        self,
        queries: np.ndarray,
        neighbours: Sequence[np.ndarray],
        target_recall: float,
    ) -> StableHashes:
        """Return a copy with the smallest bucket width that achieves ``target_recall`` on the true ``neighbours``."""
        low, high = _NARROWEST, _WIDEST
        while len(queries) and high > 1.02 * low:
            candidate = replace(self, width=(low * high) ** 0.5)
            pairs = zip(
                candidate.probe_keys(queries), map(candidate.item_keys, neighbours)
            )
            hits = np.concatenate(
                [np.isin(keys, probes).any(axis=1) for probes, keys in pairs]
            )
            low, high = (
                (low, candidate.width)
                if hits.mean() >= target_recall
                else (candidate.width, high)
            )
        return replace(self, width=high)


class BucketTable:
    """An inverted index from bucket keys to zero-based item indices."""

    def __init__(self, buckets: np.ndarray, item_indices: np.ndarray) -> None:
        self._members = item_indices[buckets.argsort()]
        self._item_count = item_indices.max() + 1
        self._buckets, self._sizes = np.unique(buckets, return_counts=True)
        self._ends = np.cumsum(self._sizes)

    def members(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct item indices in the probed buckets, in ascending order."""
        bucket_indices = np.searchsorted(self._buckets, probes) % len(self._buckets)
        bucket_indices = bucket_indices[self._buckets[bucket_indices] == probes]
        sizes = self._sizes[bucket_indices]
        entry_indices = np.arange(sizes.sum()) + np.repeat(
            self._ends[bucket_indices] - np.cumsum(sizes), sizes
        )
        is_member = np.zeros(self._item_count, bool)
        is_member[self._members[entry_indices]] = True
        return np.flatnonzero(is_member)
