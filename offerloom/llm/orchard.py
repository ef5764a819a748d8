"""Nearest codebook entry search with Orchard's algorithm (1991), vectorised over a batch of integer points.

Every entry has a list of the others sorted by distance. The search scans the list of a point's current best entry,
switches to the list of any closer entry, and never evaluates an entry twice. By the triangle inequality it can stop at
the first entry that is more than twice as far from the best entry as the point is.
"""

from typing import NamedTuple

import numpy as np

# Number of neighbour list entries checked per point in each step.
STRIDE = 16
UNREACHABLE = np.iinfo(np.int64).max


class NearestEntries(NamedTuple):
    """For each point: the nearest entry, the squared distance to it, and the number of distances computed."""

    entry: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class NeighborLists(NamedTuple):
    """Sorted neighbour lists: ``neighbors[i, step]`` holds the next ``STRIDE`` entries by distance from entry ``i``.

    A neighbour can match or beat ``i`` only for points whose squared distance to ``i`` is at least its ``reach``.
    """

    entries: np.ndarray
    neighbors: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> "NeighborLists":
        distances = np.array([_squared_norms(entries - entry) for entry in entries])
        order = np.argsort(distances, axis=1, kind="stable")
        # Halving a distance divides its square by 4. Every list is padded with at least one unreachable sentinel.
        reach = -(-np.take_along_axis(distances, order, axis=1) // 4)
        padding = ((0, 0), (0, STRIDE - len(entries) % STRIDE))
        padded = np.pad(order, padding), np.pad(
            reach, padding, constant_values=UNREACHABLE
        )
        return cls(
            entries, *(table.reshape(len(entries), -1, STRIDE) for table in padded)
        )

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find the nearest entry for each point, breaking ties by lowest index."""
        best = self._first_guess(points)
        active = np.arange(len(points))
        best_distance = _squared_norms(points - self.entries[best])
        step = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[active, best] = True
        while len(active):
            candidates = self.neighbors[best[active], step[active]]
            in_reach = (
                self.reach[best[active], step[active]] <= best_distance[active, None]
            )
            is_new = in_reach & ~visited[active[:, None], candidates]
            point = np.repeat(active, is_new.sum(axis=1))
            entry = candidates[is_new]
            visited[point, entry] = True
            distances = np.full(candidates.shape, UNREACHABLE)
            distances[is_new] = _squared_norms(
                points.take(point, axis=0) - self.entries.take(entry, axis=0)
            )

            min_distance = distances.min(axis=1)
            best_candidate = np.where(
                distances == min_distance[:, None], candidates, len(self.entries)
            ).min(axis=1)
            is_better = (min_distance < best_distance[active]) | (
                min_distance == best_distance[active]
            ) & (best_candidate < best[active])
            best[active[is_better]], best_distance[active[is_better]] = (
                best_candidate[is_better],
                min_distance[is_better],
            )
            step[active] = np.where(is_better, 0, step[active] + 1)
            active = active[is_better | in_reach[:, -1]]
        return NearestEntries(best, best_distance, visited.sum(axis=1))

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick an initial entry for each point whose component sum is close to the point's."""
        sums = self.entries.sum(axis=1)
        order = np.argsort(sums, kind="stable")
        return order.take(np.searchsorted(sums[order], points.sum(axis=1)), mode="clip")


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
