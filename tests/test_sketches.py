"""Tests for similarity bounds on high-dimensional vectors, validated against brute-force pairwise search."""

import numpy as np
import pyarrow as pa
import pytest

from offerloom.operators import gaps, kernels, sketches
from offerloom.operators.kernels import (
    Block,
    VectorLayout,
    search_above_thresholds,
    nearest_in_block,
    normalise_vectors,
)


def _make_block(features: np.ndarray, level_columns: int = 0) -> Block:
    one_hot_indices = np.random.default_rng(1).integers(
        0, 9, (len(features), level_columns)
    ) + 9 * np.arange(level_columns)
    levels = pa.array(
        (features.shape[1] + one_hot_indices).tolist(), pa.list_(pa.int32())
    )
    return Block(
        pa.array(features.tolist()),
        levels,
        VectorLayout(features.shape[1] + 9 * level_columns, 0.4),
    )


def _random_matrix(num_rows: int, width: int) -> np.ndarray:
    return np.random.default_rng(0).normal(size=(num_rows, width)) * 0.9 ** np.arange(
        width
    )


@pytest.mark.parametrize("width, level_columns", [(20, 0), (120, 0), (10, 12)])
def test_search_retains_all_neighbors_at_or_above_threshold(
    monkeypatch, width, level_columns
):
    monkeypatch.setattr(sketches, "CONTENDERS_AT_ONCE", 1_000)
    features = _random_matrix(900, width)
    features[:30], features[30:40], features[40:60] = (
        features[0],
        0,
        features[40] + 1e-5 * features[60:80],
    )
    block = _make_block(features, level_columns)
    indices = np.arange(900)
    nearest = nearest_in_block(block, indices, indices, 8)
    for thresholds in (
        nearest.cosine[nearest.rank == 5],
        np.resize([-2.0, 0.0, 0.7, 1.0], 900),
    ):
        meets_threshold = np.rint(nearest.cosine * 1e9) >= np.rint(
            thresholds[nearest.searcher] * 1e9
        )
        actual = search_above_thresholds(block, indices, indices, 8, thresholds)
        assert sorted(zip(*actual)) == sorted(
            zip(*(column[meets_threshold] for column in nearest))
        )


def test_sketch_with_third_of_dimensions_prunes_nearly_all_pairs():
    vectors = normalise_vectors(_random_matrix(2_000, 120))
    cosines = vectors @ vectors.T
    axes = sketches.Axes.of(vectors[:300], vectors[300:600])
    query_sketch, candidate_sketch = (
        axes.sketch(vectors, np.ones(len(vectors)), side) for side in (0, 1)
    )
    for level in range(len(sketches.SKETCH_DEPTHS)):
        assert (
            query_sketch.factors(level, 0) @ candidate_sketch.factors(level, 1).T
            >= cosines - 1e-6
        ).all()
    query_sketch.offsets[:] -= np.sort(cosines)[:, -3]
    level = query_sketch.cheapest_level(candidate_sketch)
    passing_pairs = np.hstack(
        list(
            sketches.iter_passing_pairs(
                query_sketch.factors(level, 0), candidate_sketch.factors(level, 1)
            )
        )
    )
    assert (
        sketches.SKETCH_DEPTHS[level] < 40
        and passing_pairs.shape[1] < 0.005 * cosines.size
    )


@pytest.mark.parametrize("width, level_columns", [(5, 0), (20, 0), (10, 12)])
def test_bidirectional_search_matches_two_one_way_searches(
    monkeypatch, width, level_columns
):
    monkeypatch.setattr(kernels, "PATCH_SIZE", 60)
    monkeypatch.setattr(kernels, "VISITORS_AT_ONCE", 200)
    monkeypatch.setattr(sketches, "SEARCHERS_PER_PRODUCT", 3)
    monkeypatch.setattr(sketches, "CANDIDATES_PER_PRODUCT", 20)
    features = _random_matrix(900, width)
    features[:30], features[30:40], features[40:60] = (
        features[0],
        0,
        features[40] + 1e-5 * features[60:80],
    )
    block = _make_block(features, level_columns)
    sides = (np.arange(0, 900, 2), np.arange(1, 900, 2))
    patches = kernels.assign_patches(block)
    nearest = [
        edge
        for pair in (sides, sides[::-1])
        for edge in zip(*nearest_in_block(block, *pair, 8))
    ]
    fifth_neighbor_cosines = np.array(
        [cosine for _, rank, _, cosine in sorted(nearest) if rank == 5]
    )
    for thresholds in (
        fifth_neighbor_cosines,
        np.resize([-2.0, 0.0, 0.7, 1.0, 0.9], 900),
    ):
        expected = sorted(
            edge
            for edge in nearest
            if np.rint(edge[3] * 1e9) >= np.rint(thresholds[edge[0]] * 1e9)
        )
        batches = kernels.search_bidirectional(block, *sides, 8, thresholds, patches)
        assert sorted(edge for batch in batches for edge in zip(*batch)) == expected
        one_way = search_above_thresholds(block, *sides, 8, thresholds, patches)
        assert sorted(zip(*one_way)) == [edge for edge in expected if edge[0] % 2 == 0]


def test_gap_bounds_prune_most_pairs_but_retain_those_meeting_either_threshold(
    monkeypatch,
):
    monkeypatch.setattr(kernels, "PATCH_SIZE", 100)
    block = _make_block(_random_matrix(2_000, 20) * 0.7 ** np.arange(20))
    indices = np.arange(2_000)
    cosines = block.directions() @ block.directions().T
    thresholds = np.sort(cosines)[:, -10]
    patches = gaps.group_by_patch(indices, kernels.assign_patches(block))
    is_compared = np.zeros(cosines.shape, bool)
    for patch_pair in gaps.iter_patch_pairs(
        block.directions, patches, patches, thresholds, block.layout.rounding
    ):
        is_compared[np.ix_(*patch_pair[:2])] = (
            np.arange(len(patch_pair.candidates)) < patch_pair.reached[:, None]
        )
    assert (
        is_compared[cosines >= np.minimum.outer(thresholds, thresholds)].all()
        and is_compared.mean() < 0.2
    )


def test_few_disjoint_rectangles_cover_skewed_candidate_counts():
    candidate_counts = np.array([1_500] * 3 + [20] * 1_400 + [0] * 5)
    rectangles = list(sketches.iter_covering_rectangles(candidate_counts))
    coverage = np.zeros((len(candidate_counts), 1_500), int)
    for rectangle in rectangles:
        coverage[rectangle] += 1
    assert (
        coverage[np.arange(1_500) < candidate_counts[:, None]].all()
        and coverage.max() == 1
        and len(rectangles) <= 3
    )


def test_outlier_does_not_force_other_queries_to_scan_all_candidates():
    candidate_counts = np.array([1_500] * 3 + [20] * 1_400)
    pair_batches = sketches.iter_passing_pairs(
        np.ones((len(candidate_counts), 1)), np.ones((1_500, 1)), candidate_counts
    )
    assert (
        candidate_counts.sum()
        <= sum(pairs.shape[1] for pairs in pair_batches)
        < 1.5 * candidate_counts.sum()
    )


def test_truncating_axes_to_sketch_level_preserves_its_bound():
    vectors = normalise_vectors(_random_matrix(400, 120))
    norms = np.ones(400)
    axes = sketches.Axes.of(vectors[:200], vectors[200:])
    for level in range(len(sketches.SKETCH_DEPTHS)):
        truncated_sketch, full_sketch = (
            basis.sketch(vectors, norms, 0) for basis in (axes.up_to(level), axes)
        )
        assert truncated_sketch.places.shape[1] == sketches.SKETCH_DEPTHS[level]
        assert np.allclose(
            truncated_sketch.factors(level, 0), full_sketch.factors(level, 0), atol=1e-7
        )


@pytest.mark.parametrize("width, level_columns", [(5, 0), (120, 0), (10, 12)])
def test_bisection_search_matches_brute_force(monkeypatch, width, level_columns):
    monkeypatch.setattr(kernels, "PATCH_SIZE", 100)
    features = _random_matrix(900, width)
    features[:30], features[30:40], features[40:60] = (
        features[0],
        0,
        features[40] + 1e-5 * features[60:80],
    )
    block = _make_block(features, level_columns)
    indices = np.arange(900)
    expected = sorted(zip(*nearest_in_block(block, indices, indices, 5)))
    # The last two cases split duplicates across patches and leave some patches smaller than the neighbor count.
    for patches in (
        kernels.assign_patches(block),
        indices * 0,
        indices % 3,
        indices.clip(max=3),
    ):
        assert (
            list(zip(*kernels.search_by_bisection(block, indices, 5, patches)))
            == expected
        )


def test_bisection_search_skips_brute_force_for_most_pairs(monkeypatch):
    monkeypatch.setattr(kernels, "PATCH_SIZE", 200)
    block = _make_block(_random_matrix(2_000, 40))
    pair_counts = []

    def spy_nearest_in_block(block, queries, candidates, *args):
        pair_counts.append(len(queries) * len(candidates))
        return nearest_in_block(block, queries, candidates, *args)

    monkeypatch.setattr(kernels, "nearest_in_block", spy_nearest_in_block)
    actual = kernels.search_by_bisection(
        block, np.arange(2_000), 5, kernels.assign_patches(block)
    )
    assert len(actual.rank) == 5 * 2_000 and sum(pair_counts) < 0.15 * 2_000**2


def test_offsets_make_pairwise_minimum_thresholds_non_negative():
    thresholds = np.append(np.random.default_rng(0).normal(0.85, 0.03, 200), [-2, 0, 1])
    offsets = sketches.compute_threshold_offsets(thresholds)
    shifted_thresholds = np.minimum.outer(thresholds, thresholds) + np.add.outer(
        offsets, offsets
    )
    assert shifted_thresholds.min() > -1e-12 and np.median(shifted_thresholds) < 0.01


@pytest.mark.parametrize("rest", [0, 1e-4, 1e-2, 1])
def test_single_precision_sketches_bound_every_cosine(rest):
    block = _make_block(
        _random_matrix(600, 120) * np.where(np.arange(120) < 4, 1, rest)
    )
    vectors_f64 = normalise_vectors(block.dense())
    vectors_f32 = block.directions()
    axes = sketches.Axes.of(
        vectors_f32[vectors_f32[:, 0] > 0.5], vectors_f32[vectors_f32[:, 0] < -0.5]
    )
    query_sketch, candidate_sketch = (
        axes.sketch(vectors_f32, np.ones(600), side) for side in (0, 1)
    )
    for level in range(len(sketches.SKETCH_DEPTHS)):
        assert (
            query_sketch.factors(level, 0) @ candidate_sketch.factors(level, 1).T
            >= vectors_f64 @ vectors_f64.T
        ).all()


def test_category_without_one_hot_index_leaves_vectors_unchanged():
    block = Block(
        pa.array([[3.0], [0.0], [3.0]]),
        pa.array([[-1], [2], [-1]]),
        VectorLayout(3, 4.0),
    )
    assert block.dense().tolist() == [[3, 0, 0], [0, 0, 4], [3, 0, 0]]
    assert np.allclose(block.directions(np.array([1, 2])), [[0, 0, 1], [0.6, 0, 0]])
