"""A learned index from ranks to offsets: error-bounded line segments and a small residual per entry.

It follows the learned rank/select dictionaries of Boffa, Ferragina and Vinciguerra (2021). A lookup predicts the offset
from the rank's segment and adds the stored residual, so it is exact while an entry takes little more than one byte.
"""

from typing import NamedTuple

import numpy as np

from offerloom.llm.words import offsets, places

MAX_ERROR = np.iinfo(np.int8).max


class RankIndex(NamedTuple):
    """Piecewise linear index: segment ``i`` starts at rank ``firsts[i]`` and offset ``intercepts[i]``, with ``slopes[i]``."""

    firsts: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, values: np.ndarray, counts: np.ndarray, max_error: int) -> "RankIndex":
        """Index consecutive runs of ``counts`` values, such that no prediction is off by more than ``max_error``.

        Each run starts as one segment through its endpoints. Segments that exceed the bound are halved until none does.
        """
        residuals = np.zeros(len(values), np.int8)
        starts = offsets(counts)[:-1][counts > 0]
        sizes = counts[counts > 0]
        segments = [(starts[:0], np.empty(0))]
        while len(starts):
            slopes = (values[starts + sizes - 1] - values[starts]) / np.maximum(
                sizes - 1, 1
            )
            local_ranks = places(sizes)
            ranks = np.repeat(starts, sizes) + local_ranks
            errors = values[ranks] - _predict_linear(
                np.repeat(values[starts], sizes), np.repeat(slopes, sizes), local_ranks
            )
            residuals[ranks] = errors.clip(-max_error, max_error)
            within_bound = (
                np.maximum.reduceat(np.abs(errors), offsets(sizes)[:-1]) <= max_error
            )
            segments.append((starts[within_bound], slopes[within_bound]))
            starts, sizes, left_sizes = (
                starts[~within_bound],
                sizes[~within_bound],
                sizes[~within_bound] // 2,
            )
            starts = np.concatenate([starts, starts + left_sizes])
            sizes = np.concatenate([left_sizes, sizes - left_sizes])

        starts, slopes = map(np.concatenate, zip(*segments))
        order = np.argsort(starts)
        return cls(starts[order], values[starts[order]], slopes[order], residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segments = np.searchsorted(self.firsts, ranks, "right") - 1
        return _predict_linear(
            self.intercepts[segments],
            self.slopes[segments],
            ranks - self.firsts[segments],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact value at each rank."""
        return self.predict(ranks) + self.residuals[ranks]


def _predict_linear(
    intercepts: np.ndarray, slopes: np.ndarray, local_ranks: np.ndarray
) -> np.ndarray:
    return intercepts + np.rint(slopes * local_ranks).astype(np.int64)
