"""NumPy kernels that Spark tasks run on a single bounded block of customer vectors.

Spark assigns customers to blocks and merges the per-block results; nothing here operates on a full table.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from offerloom.operators.boxes import Boxes
from offerloom.operators.gaps import (
    PatchPair,
    group_by_patch,
    iter_patch_pairs,
    sample_patch_pairs,
)
from offerloom.operators.sketches import (
    SAMPLE_SIZE,
    Axes,
    Sketches,
    rebatch_pairs,
    compute_threshold_offsets,
    iter_passing_pairs,
    some_of,
    sparse_flatnonzero,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BATCH_SIZE = 256
SKETCH_BATCH_SIZE = 512
VISITORS_AT_ONCE = 2_048
PAIR_BATCH_SIZE = 2_048
SEARCHERS_PER_PART = 4_096
CANDIDATES_PER_PART = 16_384
EDGES_PER_BATCH = 32_768
# Bounding boxes prune most pairs up to this many dimensions, but too few beyond it.
MAX_BOX_DIMENSIONS = 16
RARE_LEVEL_SHARE = 0.005
# Index cells only need to be compact, not optimal.
CENTROID_ITERATIONS = 10
# Smaller patches prune more pairs, but each pair of patches costs a sort.
PATCH_SIZE, SAMPLE_PER_PATCH = 5_000, 200
PATCH_PAIR_SAMPLE_SIZE = 5
# A bound has larger terms than a cosine, each already rounded, so its error can be this many times larger.
BOUND_ROUNDING_FACTOR = 20


@dataclass(frozen=True)
class VectorLayout:
    """Layout for expanding a compact vector into ``width`` dense dimensions.

    ``numbers`` fills the leading dimensions, and each entry of ``levels`` indexes a later one set to ``level_value``.
    A categorical level that was unseen when the layout was built has index -1.
    """

    width: int
    level_value: float

    @property
    def rounding(self) -> float:
        """Twice the worst-case rounding error of a float32 cosine similarity."""
        return 2 * (self.width + 4) * np.finfo(np.float32).eps


class Block:
    """Customer vectors in their compact storage format."""

    def __init__(
        self,
        numbers: pa.Array | pa.ChunkedArray,
        levels: pa.Array | pa.ChunkedArray,
        layout: VectorLayout,
    ):
        self.numbers = _as_matrix(numbers)
        self.levels = _as_matrix(levels)
        self.layout = layout
        self.lengths = np.sqrt(
            (self.numbers**2).sum(axis=1) + self.levels.shape[1] * layout.level_value**2
        )

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, layout: VectorLayout) -> "Block":
        return cls(rows["numbers"], rows["levels"], layout)

    def dense(self, rows=slice(None), dtype=np.float64) -> np.ndarray:
        return self._unfolded(
            self.numbers[rows], self.levels[rows], self.layout.level_value, dtype
        )

    def directions(self, rows: np.ndarray | None = None) -> np.ndarray:
        """Return float32 unit vectors; zero vectors stay zero."""
        arrays = self.numbers, self.levels, self.lengths
        numbers, levels, norms = (
            arrays if rows is None else (array.take(rows, axis=0) for array in arrays)
        )
        norms = np.where(norms > 0, norms, 1).astype(np.float32)[:, None]
        level_value = self.layout.level_value
        return self._unfolded(
            numbers.astype(np.float32) / norms, levels, level_value / norms, np.float32
        )

    def _unfolded(
        self,
        numbers: np.ndarray,
        levels: np.ndarray,
        level_values: float | np.ndarray,
        dtype,
    ) -> np.ndarray:
        # An unseen level (-1) is written to the previous row's padding column, which is then dropped.
        vectors = np.zeros((len(numbers), self.layout.width + 1), dtype)
        vectors[:, : numbers.shape[1]] = numbers
        vectors.ravel()[
            levels + np.arange(len(vectors))[:, None] * vectors.shape[1]
        ] = level_values
        return vectors[:, :-1]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the float64 cosine similarity of each given pair of rows."""
        dots = np.empty(len(left))
        arrays = (self.numbers, self.levels)
        ones = np.ones(self.levels.shape[1])
        for start in range(0, len(left), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            numbers, levels = (
                [array.take(rows[batch], axis=0) for rows in (left, right)]
                for array in arrays
            )
            matching_levels = np.equal(*levels).astype(np.float64) @ ones
            dots[batch] = (
                np.einsum("ij,ij->i", *numbers)
                + matching_levels * self.layout.level_value**2
            )
        norm_products = self.lengths[left] * self.lengths[right]
        return np.divide(
            dots, norm_products, out=np.zeros_like(dots), where=norm_products > 0
        )

    def first_copies(self, rows: np.ndarray, most: int) -> np.ndarray:
        """Filter ``rows`` to the first ``most`` occurrences of each distinct vector, preserving order."""
        if np.unique(self.lengths[rows], return_counts=True)[1].max(initial=0) <= most:
            return rows
        packed = np.ascontiguousarray(
            np.hstack([self.numbers[rows], self.levels[rows]])
        )
        _, vector_ids = np.unique(
            packed.view(f"V{packed.itemsize * packed.shape[1]}").ravel(),
            return_inverse=True,
        )
        order = np.argsort(vector_ids, kind="stable")
        return rows[np.sort(order[positions_within_runs(vector_ids[order]) < most])]


def _as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists)
        .flatten()
        .to_numpy()
    )
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


class Neighbors(NamedTuple):
    """Parallel arrays with one entry per neighbour; ``searcher`` (the query) and ``neighbor`` are block row indices."""

    searcher: np.ndarray
    rank: np.ndarray
    neighbor: np.ndarray
    cosine: np.ndarray


def nearest_in_block(
    block: Block,
    searchers: np.ndarray,
    candidates: np.ndarray,
    count: int,
    thresholds: np.ndarray | None = None,
) -> Neighbors:
    """Find the ``count`` nearest candidates for each query row in ``searchers``, excluding self-matches.

    A float32 matrix product shortlists candidates, allowing for worst-case rounding error, and the shortlist is
    reranked in float64. Ties at nine decimals go to the earlier row. Candidates clearly below ``thresholds`` are pruned.
    """
    # Only the first count + 1 occurrences of a vector can make the top k, so skip any further duplicates.
    candidates = block.first_copies(candidates, count + 1)
    results = [_top_k_pairs(block, searchers[:0], candidates[:0], count)]
    for batch, approx_cosines in _iter_float32_cosines(block, searchers, candidates):
        cutoffs = np.maximum(
            _top_k_lower_bound(approx_cosines, count + 1),
            -2 if thresholds is None else thresholds[batch],
        )
        shortlist = sparse_flatnonzero(
            approx_cosines >= (cutoffs - block.layout.rounding)[:, None]
        )
        rows, columns = np.divmod(shortlist, len(candidates))
        results.append(_top_k_pairs(block, batch[rows], candidates[columns], count))
    return _concat_neighbors(results)


def iter_neighbor_batches(
    block: Block,
    searchers: np.ndarray,
    candidates: np.ndarray,
    count: int,
    thresholds: np.ndarray | None = None,
) -> Iterator[Neighbors]:
    """Yield neighbours for one bounded batch of queries at a time, so a task never holds a whole tile's results."""
    for start in range(0, len(searchers), SEARCHERS_PER_PART):
        batch = searchers[start : start + SEARCHERS_PER_PART]
        if thresholds is not None:
            yield search_above_thresholds(block, batch, candidates, count, thresholds)
            continue
        top_k = nearest_in_block(block, batch, candidates[:CANDIDATES_PER_PART], count)
        for offset in range(CANDIDATES_PER_PART, len(candidates), CANDIDATES_PER_PART):
            top_k = _merge_candidates(
                block,
                top_k,
                batch,
                candidates[offset : offset + CANDIDATES_PER_PART],
                count,
            )
        yield top_k


def _merge_candidates(
    block: Block,
    top_k: Neighbors,
    searchers: np.ndarray,
    candidates: np.ndarray,
    count: int,
) -> Neighbors:
    thresholds = np.full(len(block.lengths), -2, np.float32)
    thresholds[top_k.searcher[top_k.rank == count]] = top_k.cosine[top_k.rank == count]
    new_neighbors = nearest_in_block(block, searchers, candidates, count, thresholds)
    return merge_pairs(
        block, top_k, new_neighbors.searcher, new_neighbors.neighbor, count
    )


def to_edge_batches(rows: pa.Table, neighbors: Neighbors) -> Iterator[pa.RecordBatch]:
    """Yield neighbour edges in bounded record batches, mapping row indices to customer IDs."""
    groups, ids, holdings = (
        rows[name].combine_chunks()
        for name in ("search_group", "customer_id", "holdings")
    )
    for start in range(0, len(neighbors.rank), EDGES_PER_BATCH):
        query, rank, neighbor, cosine = (
            column[start : start + EDGES_PER_BATCH] for column in neighbors
        )
        yield pa.RecordBatch.from_pydict(
            {
                "search_group": groups.take(query),
                "customer_id": ids.take(query),
                "neighbor_rank": rank,
                "neighbor_id": ids.take(neighbor),
                "neighbor_holdings": holdings.take(neighbor),
                "cosine": cosine,
            }
        )


def search_above_thresholds(
    block: Block,
    searchers: np.ndarray,
    candidates: np.ndarray,
    count: int,
    thresholds: np.ndarray,
    patch_ids: np.ndarray | None = None,
) -> Neighbors:
    """Like ``nearest_in_block``, but limited to candidates that meet each query row's similarity threshold.

    Exact cosines are computed only for pairs whose upper bound meets the threshold. ``patch_ids`` affects
    performance only.
    """
    pairs = _iter_candidate_pairs(
        block,
        searchers,
        block.first_copies(candidates, count + 1),
        thresholds,
        patch_ids,
    )
    return _concat_neighbors(_top_k_above_thresholds(block, [pairs], count, thresholds))


def search_bidirectional(
    block: Block,
    left: np.ndarray,
    right: np.ndarray,
    count: int,
    thresholds: np.ndarray,
    patch_ids: np.ndarray,
) -> Iterator[Neighbors]:
    """Like ``search_above_thresholds``, but in both directions between two disjoint sets of rows.

    Results are yielded in batches, and each pair's bound is computed once.
    """
    capped_left, capped_right = (
        block.first_copies(rows, count + 1) for rows in (left, right)
    )
    pair_iterators = [
        _iter_candidate_pairs(
            block, capped_left, capped_right, thresholds, patch_ids, both_ways=True
        ),
        # Excess duplicates can't be selected as neighbours, but still need neighbours of their own.
        _iter_candidate_pairs(
            block,
            np.setdiff1d(left, capped_left, assume_unique=True),
            capped_right,
            thresholds,
            patch_ids,
        ),
        _iter_candidate_pairs(
            block,
            np.setdiff1d(right, capped_right, assume_unique=True),
            capped_left,
            thresholds,
            patch_ids,
        ),
    ]
    return _top_k_above_thresholds(block, pair_iterators, count, thresholds)


def search_by_bisection(
    block: Block, rows: np.ndarray, count: int, patch_ids: np.ndarray
) -> Neighbors:
    """Like ``nearest_in_block``, with ``rows`` as both queries and candidates.

    Each half of the patches is searched recursively, giving the thresholds for one bidirectional search across halves.
    """
    unique_patches = np.unique(patch_ids[rows])
    if len(unique_patches) == 1:
        return _concat_neighbors(iter_neighbor_batches(block, rows, rows, count))
    in_first_half = patch_ids[rows] < unique_patches[len(unique_patches) // 2]
    thresholds = np.full(len(patch_ids), -2.0)
    halves = rows[in_first_half], rows[~in_first_half]
    top_k = _concat_neighbors(
        search_by_bisection(block, half, count, patch_ids) for half in halves
    )
    thresholds[top_k.searcher[top_k.rank == count]] = top_k.cosine[top_k.rank == count]
    cross_neighbors = _concat_neighbors(
        search_bidirectional(block, *halves, count, thresholds, patch_ids)
    )
    return merge_pairs(
        block, top_k, cross_neighbors.searcher, cross_neighbors.neighbor, count
    )


def _concat_neighbors(parts: Iterable[Neighbors]) -> Neighbors:
    return Neighbors(*map(np.concatenate, zip(*parts)))


def _top_k_above_thresholds(
    block: Block, pair_iterators: list[Iterator], count: int, thresholds: np.ndarray
) -> Iterator[Neighbors]:
    """Rank pairs that meet their threshold, compacting the buffer whenever it exceeds twice the maximum result size."""

    def iter_top_k(pairs: np.ndarray) -> Iterator[Neighbors]:
        pairs.sort()
        for batch in np.split(
            pairs,
            pairs.searchsorted(
                np.arange(0, len(thresholds), VISITORS_AT_ONCE)[1:] << 32
            ),
        ):
            yield _top_k_pairs(block, batch >> 32, batch & 0xFFFFFFFF, count)

    buffer = np.empty(0, np.int64)
    for left, right in rebatch_pairs(
        batch for batches in pair_iterators for batch in batches
    ):
        meets_threshold = np.rint(block.cosines(left, right) * 1e9) >= np.rint(
            thresholds[left] * 1e9
        )
        buffer = np.append(buffer, left[meets_threshold] << 32 | right[meets_threshold])
        if len(buffer) > 2 * count * len(thresholds):
            buffer = np.concatenate(
                [top_k.searcher << 32 | top_k.neighbor for top_k in iter_top_k(buffer)]
            )
    return iter_top_k(buffer)


def merge_pairs(
    block: Block, top_k: Neighbors, left: np.ndarray, right: np.ndarray, count: int
) -> Neighbors:
    """Merge additional row pairs into ``top_k``, keeping the best ``count`` neighbours per query."""
    pairs = np.sort(
        np.append(top_k.searcher << 32 | top_k.neighbor, left << 32 | right)
    )
    return _top_k_pairs(block, pairs >> 32, pairs & 0xFFFFFFFF, count)


def _iter_candidate_pairs(
    block: Block,
    searchers: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
    patch_ids: np.ndarray | None,
    both_ways: bool = False,
) -> Iterator:
    """Yield query-candidate pairs that may meet the query's threshold. ``both_ways`` adds the reverse direction."""
    if not len(searchers) or not len(candidates):
        return
    if block.layout.width > MAX_BOX_DIMENSIONS:
        sides = (
            [rows] if patch_ids is None else group_by_patch(rows, patch_ids)
            for rows in (searchers, candidates)
        )
        yield from _prune_with_sketches(block, *sides, thresholds, both_ways)
        return
    yield from _prune_with_boxes(block, searchers, candidates, thresholds)
    if both_ways:
        yield from _prune_with_boxes(block, candidates, searchers, thresholds)


def _prune_with_boxes(
    block: Block, searchers: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> Iterator:
    boxes = Boxes.around(block.directions(candidates))
    for group, unit_vectors, active_dims in _project_to_active_dimensions(
        block, searchers
    ):
        projected_boxes = boxes.at_places(active_dims)
        for start in range(0, len(group), VISITORS_AT_ONCE):
            batch = slice(start, start + VISITORS_AT_ONCE)
            relaxed_thresholds = (
                thresholds[group[batch]] - block.layout.rounding
            ).astype(np.float32)
            for rows, columns in projected_boxes.contenders(
                unit_vectors[batch], relaxed_thresholds
            ):
                yield group[batch][rows], candidates[columns]


def _prune_with_sketches(
    block: Block,
    searchers: list[np.ndarray],
    candidates: list[np.ndarray],
    thresholds: np.ndarray,
    both_ways: bool,
) -> Iterator:
    """Yield candidate pairs for patches of high-dimensional vectors, pruning by patch gaps and then by sketches."""
    query_rows = np.concatenate(searchers + candidates * both_ways)
    query_thresholds = np.full(len(block.lengths), np.inf)
    query_thresholds[query_rows] = thresholds[query_rows]
    if not (
        patch_pairs := list(
            iter_patch_pairs(
                block.directions,
                searchers,
                candidates,
                query_thresholds,
                block.layout.rounding,
            )
        )
    ):
        return
    is_paired = np.zeros((2, len(block.lengths)), bool)
    factor_indices = np.zeros((2, len(block.lengths)), np.intp)
    for pair in patch_pairs:
        is_paired[0][pair.searchers] = is_paired[1][pair.candidates] = True
    # Keep each patch's factors contiguous for CPU cache locality when processing a patch pair.
    sides = [
        rows[is_paired[side][rows]]
        for side, rows in enumerate(map(np.concatenate, (searchers, candidates)))
    ]
    axes = Axes.of(*(block.directions(some_of(rows)) for rows in sides))
    relaxed_thresholds = (
        query_thresholds - BOUND_ROUNDING_FACTOR * block.layout.rounding
    ).astype(np.float32)
    level = max(
        _select_sketch_level(block, axes, pair, relaxed_thresholds)
        for pair in sample_patch_pairs(patch_pairs, PATCH_PAIR_SAMPLE_SIZE)
    )

    offsets = np.zeros_like(relaxed_thresholds)
    factors = []
    offsets[query_rows] = (
        compute_threshold_offsets(relaxed_thresholds[query_rows])
        if both_ways
        else -relaxed_thresholds[query_rows]
    )
    for side, rows in enumerate(sides):
        sketches, factor_indices[side][rows] = _build_sketches(
            block, axes.up_to(level), rows, side
        ), np.arange(len(rows))
        if both_ways or side == 0:
            sketches.offsets[:] += offsets[rows]
        factors.append(sketches.factors(level, side))
    for pair in patch_pairs:
        left, right = (
            factors[side].take(factor_indices[side].take(pair[side]), axis=0)
            for side in (0, 1)
        )
        rows = np.append(pair.searchers, pair.candidates)
        threshold_args = (
            (relaxed_thresholds.take(rows), offsets.take(rows)) if both_ways else ()
        )
        yield from map(
            rows.take, iter_passing_pairs(left, right, pair.reached, *threshold_args)
        )


def _select_sketch_level(
    block: Block, axes: Axes, meeting: PatchPair, thresholds: np.ndarray
) -> int:
    query_side = np.argmin([thresholds[meeting[side]].mean() for side in (0, 1)])
    sample = {
        query_side: some_of(meeting[query_side], SAMPLE_SIZE // 4),
        1 - query_side: some_of(meeting[1 - query_side]),
    }
    query_sketches, candidate_sketches = (
        _build_sketches(block, axes, rows, side) for side, rows in sample.items()
    )
    query_sketches.offsets[:] -= thresholds[sample[query_side]]
    return query_sketches.cheapest_level(candidate_sketches)


def _build_sketches(block: Block, axes: Axes, rows: np.ndarray, side: int) -> Sketches:
    batches = np.split(rows, range(SKETCH_BATCH_SIZE, len(rows), SKETCH_BATCH_SIZE))
    parts = [
        axes.sketch(block.directions(batch), np.sign(block.lengths[batch]), side)
        for batch in batches
    ]
    return Sketches(*map(np.concatenate, zip(*parts)))


def _project_to_active_dimensions(
    block: Block, searchers: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query group, its unit vectors projected onto its non-zero dimensions, and that dimension mask.

    Many dimensions encode rare categorical levels, so the few queries that have one are grouped separately.
    """
    levels = block.levels[searchers]
    is_common = (
        np.bincount(levels.ravel())[levels] >= RARE_LEVEL_SHARE * len(searchers)
    ).all(axis=1)
    for group in (searchers[is_common], searchers[~is_common]):
        unit_vectors = block.directions(group)
        active_dims = unit_vectors.any(axis=0)
        yield group, unit_vectors.compress(active_dims, axis=1), active_dims


def _iter_float32_cosines(
    block: Block, searchers: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of queries with their float32 cosine similarities to all candidates."""
    candidate_vectors = block.directions(candidates)
    for group, unit_vectors, active_dims in _project_to_active_dimensions(
        block, searchers
    ):
        projected_candidates = candidate_vectors.compress(active_dims, axis=1)
        for start in range(0, len(group), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            yield group[batch], unit_vectors[batch] @ projected_candidates.T


def _top_k_pairs(
    block: Block, left: np.ndarray, right: np.ndarray, count: int
) -> Neighbors:
    """Rank row pairs by cosine and keep the top ``count`` per left row. Pairs must be sorted in ascending order."""
    left, right = left[left != right], right[left != right]
    cosines = block.cosines(left, right)
    order = np.argsort(
        (left << 32) - np.rint(cosines * 1e9).astype(np.int64), kind="stable"
    )
    ranks = positions_within_runs(left).astype(np.int32) + 1
    top_indices = order[ranks <= count]
    return Neighbors(
        left[top_indices],
        ranks[ranks <= count],
        right[top_indices],
        cosines[top_indices],
    )


def _top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a lower bound on each row's ``count``-th highest score, using the maxima of small column groups."""
    num_rows, num_columns = scores.shape
    if num_columns <= count:
        return np.full(num_rows, -np.inf, scores.dtype)
    num_groups = min(num_columns, 16 * count)
    maxima = (
        scores[:, : num_columns - num_columns % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.partition(maxima, num_groups - count, axis=1)[:, num_groups - count]


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm; zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def find_top_centroids(
    unit_vectors: np.ndarray, centres: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and cosines of up to ``count`` nearest centroids per unit vector; ties go to the lower index."""
    indices = np.empty((len(unit_vectors), min(count, len(centres))), np.int32)
    cosines = np.empty(indices.shape)
    for start in range(0, len(unit_vectors), VISITORS_AT_ONCE):
        batch = slice(start, start + VISITORS_AT_ONCE)
        # Compute in float64 and round, so that a vector's centroid ranking doesn't depend on its batch.
        scores = (unit_vectors[batch].astype(np.float64) @ centres.T).round(6)
        indices[batch] = (
            scores.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-scores, kind="stable")[:, :count]
        )
        cosines[batch] = np.take_along_axis(scores, indices[batch], axis=1)
    return indices, cosines


def find_top_centroid_labels(
    unit_vectors: np.ndarray, centres: np.ndarray, labels: np.ndarray, count: int
) -> np.ndarray:
    """Pack ``find_top_centroids`` results for merging by sort: distance in the high 32 bits, label in the low 32."""
    indices, cosines = find_top_centroids(unit_vectors, centres, count)
    return np.rint((2 - cosines) * 1e6).astype(np.int64) << 32 | labels[indices]


def fit_spherical_kmeans(unit_vectors: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Fit spherical k-means and return up to ``count`` distinct centroids. Empty clusters are dropped."""
    centres = unit_vectors[
        np.random.default_rng(seed).permutation(len(unit_vectors))[:count]
    ]
    for _ in range(CENTROID_ITERATIONS):
        labels = find_top_centroids(unit_vectors, centres, 1)[0].ravel()
        order = np.argsort(labels, kind="stable")
        centres = normalise_vectors(
            np.add.reduceat(
                unit_vectors[order],
                np.flatnonzero(positions_within_runs(labels[order]) == 0),
            )
        )
    return centres


def assign_patches(block: Block) -> np.ndarray:
    """Return a patch ID for each row. A patch is a cluster of about ``PATCH_SIZE`` vectors with similar directions."""
    rows = np.arange(len(block.lengths))
    num_patches = 1 + len(rows) // PATCH_SIZE
    centres = fit_spherical_kmeans(
        block.directions(some_of(rows, num_patches * SAMPLE_PER_PATCH)),
        num_patches,
        seed=0,
    )
    return np.concatenate(
        [
            (block.directions(batch) @ centres.T).argmax(axis=1)
            for batch in np.array_split(rows, num_patches)
        ]
    )


def assign_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid; ties at nine decimals go to the lower index."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)[:, None] + (
        centres**2
    ).sum(axis=1)
    return np.rint((squared_norms - 2 * (vectors @ centres.T)) * 1e9).argmin(axis=1)


def sum_by_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned vectors, followed by their count."""
    membership = np.eye(len(centres))[:, assign_centroids(vectors, centres)]
    return np.column_stack([membership @ vectors, membership.sum(axis=1)])
