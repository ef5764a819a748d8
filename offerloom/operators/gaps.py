"""Prune customer pairs using distance bounds between patches, avoiding a dot product for each pair.

A patch is a small cluster of similar unit vectors. The distance between two vectors is at least the distance between
their projections onto the line through their patch centroids. With rows sorted by that projection, each query only
needs comparing with a short, often empty, prefix of a patch's candidates. The bound holds for any patches and
centroids; compact patches make it tight.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from offerloom.operators.sketches import some_of

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_MEAN = 200


class PatchPair(NamedTuple):
    """Row indices of a query patch (``searchers``) and a candidate patch.

    Query ``i`` only needs comparing with the first ``reached[i]`` candidates. ``reached`` is non-increasing.
    """

    searchers: np.ndarray
    candidates: np.ndarray
    reached: np.ndarray


def group_by_patch(rows: np.ndarray, patch_ids: np.ndarray) -> list[np.ndarray]:
    """Group row indices by their entry in ``patch_ids``."""
    rows = rows[np.argsort(patch_ids[rows], kind="stable")].astype(np.int32)
    return np.split(rows, np.flatnonzero(np.diff(patch_ids[rows])) + 1)


def iter_patch_pairs(
    get_vectors: Callable[[np.ndarray], np.ndarray],
    query_patches: list[np.ndarray],
    candidate_patches: list[np.ndarray],
    min_similarities: np.ndarray,
    tolerance: float,
) -> Iterator[PatchPair]:
    """Yield, for each pair of patches, the row pairs whose cosine similarity may meet either row's threshold.

    ``get_vectors`` returns the unit or zero vectors of the given rows. ``tolerance`` is twice the maximum rounding
    error of a cosine similarity.
    """
    sides = (query_patches, candidate_patches)
    radii = np.sqrt((2 - 2 * min_similarities).clip(min=0) + tolerance).astype(
        np.float32
    )
    query_centroids, candidate_centroids = (
        np.array(
            [get_vectors(some_of(rows, ROWS_PER_MEAN)).mean(axis=0) for rows in side]
        )
        for side in sides
    )
    # The larger of two radii is at most a base radius plus each radius's excess over that base.
    base_radii = (
        np.add.outer(*([np.median(radii[rows]) for rows in side] for side in sides)) / 2
    )
    centroid_distances = np.array(
        [
            np.linalg.norm(candidate_centroids - centroid, axis=1)
            for centroid in query_centroids
        ]
    )
    lower_bounds = [
        (candidate_centroids[j] - query_centroids) @ get_vectors(rows).T
        - centroid_distances[:, [j]] * (radii[rows] - base_radii[:, [j]]).clip(min=0)
        for j, rows in enumerate(candidate_patches)
    ]
    min_lower_bounds = np.column_stack([bounds.min(axis=1) for bounds in lower_bounds])
    for i, rows in enumerate(query_patches):
        margins = centroid_distances[i, :, None] * np.maximum(
            radii[rows], base_radii[i, :, None]
        )
        upper_bounds = (
            (candidate_centroids - query_centroids[i]) @ get_vectors(rows).T
            + margins
            + 4 * tolerance
        )
        max_upper_bounds = upper_bounds.max(axis=1)
        for j in np.flatnonzero(min_lower_bounds[i] <= max_upper_bounds):
            query_rows, negated_upper_bounds = _filter_and_sort(
                -min_lower_bounds[i, j], -upper_bounds[j], rows
            )
            candidate_rows, bounds = _filter_and_sort(
                max_upper_bounds[j], lower_bounds[j][i], candidate_patches[j]
            )
            yield PatchPair(
                query_rows,
                candidate_rows,
                bounds.searchsorted(-negated_upper_bounds, "right").astype(np.int32),
            )


def sample_patch_pairs(patch_pairs: list[PatchPair], count: int) -> list[PatchPair]:
    """Sample up to ``count`` patch pairs, weighted by their number of row pairs."""
    cumulative_counts = np.cumsum([pair.reached.sum() for pair in patch_pairs])
    return [
        patch_pairs[index]
        for index in np.unique(
            cumulative_counts.searchsorted(
                cumulative_counts[-1] * (np.arange(count) + 0.5) / count
            )
        )
    ]


def _filter_and_sort(
    max_value: float, values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (indices,) = (values <= max_value).nonzero()
    indices = indices.take(values.take(indices).argsort())
    return rows.take(indices), values.take(indices)
