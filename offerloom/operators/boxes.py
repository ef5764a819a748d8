"""Upper bounds on cosine similarity, used to prune groups of candidates without scoring them.

A tile's candidates are partitioned into small groups of similar direction. Each group has a bounding box: the
minimum and maximum of its members in each dimension. No member's cosine with a query can exceed the query's largest
dot product with a corner of the box. For holdings and categories, that bound counts only the features the query
shares with at least one member.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOX_SIZE = 48
CONTENDERS_AT_ONCE = 1_000_000


class Boxes(NamedTuple):
    """Unit ``vectors`` ordered by bounding box, with original indices in ``rows`` and box offsets in ``starts``."""

    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Boxes":
        groups = list(_split_into_boxes(np.ascontiguousarray(vectors)))
        indices = np.concatenate(groups)
        sizes = np.array([len(group) for group in groups])
        vectors = vectors[indices]
        starts = np.append(0, sizes.cumsum())
        lows = highs = vectors[starts[:-1]]
        for offset in range(1, sizes.max()):
            members = vectors.take(starts[:-1] + offset % sizes, axis=0)
            lows = np.minimum(lows, members)
            highs = np.maximum(highs, members)
        return cls(vectors, lows, highs, indices, starts)

    def at_places(self, dimension_mask: np.ndarray) -> "Boxes":
        return Boxes(
            *(matrix.compress(dimension_mask, axis=1) for matrix in self[:3]),
            self.rows,
            self.starts,
        )

    def within_reach(self, searchers: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a (box, query) mask that is true where the cosine upper bound meets the query's threshold."""
        has_negative = (searchers < 0).any(axis=0)
        corners = np.hstack([self.highs, self.lows[:, has_negative]])
        return (
            corners
            @ np.hstack(
                [searchers.clip(min=0), searchers[:, has_negative].clip(max=0)]
            ).T
            >= thresholds
        )

    def contenders(
        self, searchers: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of (query, candidate) row indices whose cosine meets the query's threshold."""
        matches, pair_count = [], 0
        for query_mask, start, stop in zip(
            self.within_reach(searchers, thresholds), self.starts, self.starts[1:]
        ):
            query_indices = query_mask.nonzero()[0]
            cosines = self.vectors[start:stop] @ searchers.take(query_indices, axis=0).T
            if len(hits := np.flatnonzero(cosines >= thresholds.take(query_indices))):
                candidate_offsets, query_offsets = np.divmod(hits, len(query_indices))
                matches.append(
                    (query_indices[query_offsets], self.rows[start + candidate_offsets])
                )
                pair_count += len(hits)
            if pair_count and (
                pair_count > CONTENDERS_AT_ONCE or stop == len(self.rows)
            ):
                yield np.hstack(matches)
                matches, pair_count = [], 0


def _split_into_boxes(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows at the mean of the dimension with the highest sampled variance until groups fit ``BOX_SIZE``."""
    stack = [np.arange(len(vectors))]
    while stack:
        indices = stack.pop()
        if len(indices) <= BOX_SIZE:
            yield indices
            continue
        sample = vectors.take(indices[:: 1 + len(indices) // 64], axis=0)
        values = vectors[
            indices,
            (
                len(sample) * np.einsum("ij,ij->j", sample, sample)
                - sample.sum(axis=0) ** 2
            ).argmax(),
        ]
        left_mask = values <= values.sum() / len(indices)
        if np.count_nonzero(left_mask) in (0, len(indices)):
            left_mask = np.arange(len(indices)) < len(indices) // 2
        stack += [indices[left_mask], indices[~left_mask]]
