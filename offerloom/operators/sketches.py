"""Upper bounds on the cosine similarity of high-dimensional vectors, from low-dimensional dot products.

Query vectors (``searchers``) and candidates are each mean-centred and projected onto their principal axes. A sketch
stores the leading components and the residual norm. The residuals of two vectors add at most the product of their
norms to the similarity (Cauchy-Schwarz). Any means and axes give a valid bound; well-fitted ones make it tight.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Supported sketch sizes, in number of leading components.
SKETCH_DEPTHS = (5, 9, 13, 21, 29, 37, 45, 61, 77)
# Approximate cost of one exact cosine similarity, measured in components of a sketch dot product.
CANDIDATE_PAIR_COST = 7_000
SAMPLE_SIZE = 512
# Tile shape at which a matrix product fits in the CPU cache.
SEARCHERS_PER_PRODUCT = 384
CANDIDATES_PER_PRODUCT = 384
# The overhead of one more matrix product is about the cost of evaluating this many unneeded pairs.
MAX_EXTRA_PAIRS = 12_000
# Tiles with few rows cost more per pair, so a row that needs this fraction of the tile width is treated as full.
FULL_ROW_THRESHOLD = 0.85
# Below this many entries, bit-packing a mask costs more than it saves.
SMALL_MASK_SIZE = 16_384
# Error bound on a squared residual norm, in machine epsilons per vector dimension.
RESIDUAL_ROUNDING_FACTOR = 24
CONTENDERS_AT_ONCE = 500_000


def some_of(rows: np.ndarray, most: int = SAMPLE_SIZE) -> np.ndarray:
    return rows[:: 1 + len(rows) // most]


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, bit-packing it to skip eight false entries at a time."""
    packed = np.packbits(mask.ravel())
    (byte_indices,) = (packed != 0).nonzero()
    (bit_indices,) = np.unpackbits(packed[byte_indices]).view(bool).nonzero()
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7


class Sketches(NamedTuple):
    """Each vector's leading components (``places``), residual norms at the ``SKETCH_DEPTHS`` (``rests``) and offset.

    A pair's cosine similarity is the sum of their offsets plus the dot product of their untruncated components.
    """

    places: np.ndarray
    rests: np.ndarray
    offsets: np.ndarray

    def factors(self, level: int, side: int) -> np.ndarray:
        """Return rows whose dot products with those of the other ``side`` give the bound at ``SKETCH_DEPTHS[level]``."""
        bias = [self.offsets, np.ones_like(self.offsets)]
        return np.column_stack(
            [
                self.places[:, : SKETCH_DEPTHS[level]],
                self.rests[:, level],
                bias[side],
                bias[1 - side],
            ]
        )

    def cheapest_level(self, candidates: "Sketches") -> int:
        """Estimate from a sample which level minimises the cost of the bounds plus exact scoring of passing pairs."""
        query_sample = Sketches(*(some_of(array, SAMPLE_SIZE // 4) for array in self))
        candidate_sample = Sketches(*map(some_of, candidates))
        bounds = (
            query_sample.factors(level, 0) @ candidate_sample.factors(level, 1).T
            for level in range(len(SKETCH_DEPTHS))
        )
        pass_rates = np.array(
            [np.count_nonzero(bound >= 0) / bound.size for bound in bounds]
        )
        return int(np.argmin(SKETCH_DEPTHS + CANDIDATE_PAIR_COST * pass_rates))


class Axes(NamedTuple):
    """The ``means`` of the queries (side 0) and the candidates (side 1), and orthonormal ``axes`` as columns."""

    means: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, searchers: np.ndarray, candidates: np.ndarray) -> "Axes":
        means = np.array(
            [
                vectors.mean(axis=0, dtype=np.float64)
                for vectors in (searchers, candidates)
            ]
        )
        centred = np.vstack([searchers - means[0], candidates - means[1]])
        return cls(
            means,
            np.linalg.eigh(centred.T @ centred)[1][:, ::-1][
                :, : SKETCH_DEPTHS[-1]
            ].copy(),
        )

    def up_to(self, level: int) -> "Axes":
        """Truncate to the first ``SKETCH_DEPTHS[level]`` axes."""
        return Axes(self.means, self.axes[:, : SKETCH_DEPTHS[level]].copy())

    def sketch(self, vectors: np.ndarray, norms: np.ndarray, side: int) -> Sketches:
        """Sketch the L2-normalised vectors, computing in the input dtype and storing the result as float32."""
        dtype, mean = vectors.dtype, self.means[side]
        projections = vectors @ np.hstack([self.axes, self.means.T], dtype=dtype)
        projections /= np.where(norms > 0, norms, 1).astype(dtype)[:, None]
        components = projections[:, :-2] - (mean @ self.axes).astype(dtype)
        mean_dots = projections[:, -2:]
        # A small residual is the difference of two large squares; add a margin so rounding never underestimates it.
        margin = RESIDUAL_ROUNDING_FACTOR * (len(mean) + 4) * np.finfo(dtype).eps
        total_sq_norms = (
            (norms > 0) - 2 * mean_dots[:, side] + mean @ mean + margin
        ).astype(dtype)
        leading_sq_norms = components**2 @ (
            np.arange(components.shape[1])[:, None] < SKETCH_DEPTHS
        ).astype(dtype)
        residual_norms = np.sqrt(
            (total_sq_norms[:, None] - leading_sq_norms).clip(min=0)
        )
        offsets = mean_dots[:, 1 - side] - self.means[0] @ self.means[1] / 2
        return Sketches(
            *(
                array.astype(np.float32, copy=False)
                for array in (components, residual_norms, offsets)
            )
        )


def compute_threshold_offsets(thresholds: np.ndarray) -> np.ndarray:
    """Return per-row offsets such that any two rows' offsets plus their lower threshold sum to 0 or slightly more."""
    median = np.median(thresholds)
    return (median - thresholds).clip(min=0) - median / 2


def iter_passing_pairs(
    left: np.ndarray,
    right: np.ndarray,
    row_widths: np.ndarray | None = None,
    thresholds: np.ndarray | None = None,
    threshold_offsets: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield (query, candidate) index pairs whose factors have a dot product >= 0. Right indices start at ``len(left)``.

    ``row_widths`` must be non-increasing and gives the number of right rows to compare with each left row. With
    ``thresholds``, both sides act as queries, and a dot product minus the two rows' ``threshold_offsets`` must meet
    the query's threshold. A single sign check per dot product thus prefilters both directions.
    """
    row_widths = np.full(len(left), len(right)) if row_widths is None else row_widths
    for rows, columns in iter_covering_rectangles(row_widths):
        dot_products = left[rows] @ right[columns].T
        if not (is_passing := dot_products >= 0).any():
            continue
        flat_indices = (
            is_passing.ravel().nonzero()[0]
            if is_passing.size < SMALL_MASK_SIZE
            else sparse_flatnonzero(is_passing)
        )
        left_indices, right_indices = np.divmod(flat_indices, dot_products.shape[1])
        pairs = np.array(
            [rows.start + left_indices, len(left) + columns.start + right_indices]
        )
        if thresholds is None:
            yield pairs
            continue
        meets_threshold = dot_products.take(flat_indices) - threshold_offsets.take(
            pairs
        ).sum(axis=0) >= thresholds.take(pairs)
        yield np.array([pairs[meets_threshold], pairs[::-1][meets_threshold]])


def iter_covering_rectangles(row_widths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield disjoint tiles that cover the first ``row_widths[i]`` columns of each row ``i`` with little excess.

    Between distant patches, a few outlier rows need many columns and the rest very few, so tiles range from wide to tall.
    """
    top = 0
    area = SEARCHERS_PER_PRODUCT * CANDIDATES_PER_PRODUCT
    while top < len(row_widths) and (width := int(row_widths[top])):
        extra_pairs = (
            FULL_ROW_THRESHOLD * width
            - row_widths[top : top + max(SEARCHERS_PER_PRODUCT, area // width)]
        ).cumsum()
        height = int(extra_pairs.searchsorted(MAX_EXTRA_PAIRS, "right"))
        for start in range(0, width, area // height):
            yield slice(top, top + height), slice(
                start, min(width, start + area // height)
            )
        top += height


def rebatch_pairs(parts: Iterable[Sequence[np.ndarray]]) -> Iterator[np.ndarray]:
    """Concatenate small batches of pairs into larger batches of bounded size."""
    buffer, pair_count = [], 0
    for batch in parts:
        buffer.append(batch)
        pair_count += len(batch[0])
        if pair_count > CONTENDERS_AT_ONCE:
            yield np.hstack(buffer, dtype=np.int64)
            buffer, pair_count = [], 0
    if pair_count:
        yield np.hstack(buffer, dtype=np.int64)
