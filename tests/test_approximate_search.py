"""Test the cell index and recall-tuned approximate nearest neighbor search against brute force."""

import numpy as np
import pandas as pd
import pytest

from offerloom import Settings
from offerloom.catalog import FLAG_COLUMNS
from offerloom.operators import approximate, cells
from offerloom.operators.kernels import (
    find_top_centroids,
    fit_spherical_kmeans,
    normalise_vectors,
)
from offerloom.plans.lookalikes import Base
from offerloom.plans.similarity import queries

NEIGHBOR_COUNT = 10


def _make_base(
    spark,
    size: int,
    seed_expr: str = "id",
    *columns: str,
    key: str = "id",
    partitions: int = 2,
) -> Base:
    """Build synthetic customers with five uniform features. Equal ``seed_expr`` values give duplicate vectors."""
    flags = [f"0 AS {flag}" for flag in FLAG_COLUMNS.values()]
    features = [f"xxhash64({axis}, {seed_expr}) / 9e18 AS x{axis}" for axis in range(5)]
    df = spark.range(size, numPartitions=partitions).selectExpr(
        f"{key} AS customer_id", *flags, *features, *columns
    )
    return Base.of(df, "none", Settings())


def _validate_and_measure_recall(base: Base, actual: pd.DataFrame) -> float:
    """Assert that each query customer has distinct non-self neighbors with correct cosines, then return the recall."""
    vectors = (
        base.vectors.select("customer_id", "numbers")
        .toPandas()
        .set_index("customer_id")
    )
    unit_vectors = normalise_vectors(np.stack(vectors.numbers))
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    left, right = (
        vectors.index.get_indexer(actual[name])
        for name in ("customer_id", "neighbor_id")
    )
    assert set(
        actual.groupby("customer_id")
        .neighbor_id.agg(["size", "nunique"])
        .to_numpy()
        .ravel()
    ) == {NEIGHBOR_COUNT}
    assert np.allclose(actual.cosine, similarities[left, right])
    return np.mean(
        similarities[left, right]
        >= np.partition(similarities, -NEIGHBOR_COUNT)[left, -NEIGHBOR_COUNT] - 1e-6
    )


def test_duplicate_vectors_share_centroid_and_ties_break_by_index():
    unit_vectors = np.repeat(np.eye(3, dtype=np.float32), 5, axis=0)
    assert sorted(fit_spherical_kmeans(unit_vectors, 15, seed=0).tolist()) == sorted(
        np.eye(3).tolist()
    )
    indices, cosines = find_top_centroids(unit_vectors[5:6], np.eye(3), 9)
    assert indices.tolist() == [[1, 0, 2]] and cosines.tolist() == [[1, 0, 0]]


def test_audited_recall_generalizes_and_cost_is_near_linear_in_low_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_SIZE", 40)
    pairs_per_customer = []
    for size in (1_000, 6_000):
        base = _make_base(spark, size)
        search = base.approximate_search(NEIGHBOR_COUNT, Settings())
        actual = search.neighbors().toPandas()
        curve = search.recall_curve().toPandas()
        (chosen,) = curve[curve.is_chosen].itertuples()
        assert chosen.reach == curve.reach[curve.audited_recall >= 0.95].min()
        assert actual.customer_id.nunique() == size
        assert _validate_and_measure_recall(base, actual) == pytest.approx(
            chosen.audited_recall, abs=0.015
        )

        probes = search.placed.toPandas().cells
        query_counts = probes.str[0].value_counts()
        candidate_counts = probes.str[: chosen.reach].explode().value_counts()
        assert (
            chosen.pairs
            == (query_counts * candidate_counts).sum()
            == round(chosen.pair_share * size**2)
        )
        pairs_per_customer.append(chosen.pairs / size)
    assert pairs_per_customer[1] < 1.5 * pairs_per_customer[0]


def test_probe_count_increases_until_target_recall_is_met(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_SIZE", 40)
    monkeypatch.setattr(approximate, "FIRST_VISITS", 1)
    monkeypatch.setattr(approximate, "CELLS_PER_VISIT", 2)
    base = _make_base(spark, 480, key="'C' || id")
    search = base.approximate_search(NEIGHBOR_COUNT, Settings(recall=0.99))
    assert (
        search.reach > 2
        and _validate_and_measure_recall(base, search.neighbors().toPandas()) >= 0.99
    )


def test_cell_assignments_are_independent_of_partitioning_and_slice_size(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_SIZE", 40)
    assignments = []
    for partitions, slice_size in ((1, 50_000), (5, 2)):
        monkeypatch.setattr(cells, "VISITORS_PER_SLICE", slice_size)
        base = _make_base(spark, 300, partitions=partitions)
        assigned_df = cells.Cells.fit(base.vectors, base.space.layout, 300).place(
            base.vectors, 2, 4
        )
        assignments.append(dict(assigned_df.select("customer_id", "cells").collect()))
    assert assignments[0] == assignments[1] and len(assignments[0]) == 300


def test_broadcast_centroids_give_same_assignments_without_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(cells, "CELL_SIZE", 40)
    monkeypatch.setattr(cells, "VISITORS_PER_SLICE", 20)
    base = _make_base(spark, 300)
    index = cells.Cells.fit(base.vectors, base.space.layout, 300)
    assignments = []
    for broadcast_threshold in (cells.BROADCAST_BYTES, 0):
        monkeypatch.setattr(cells, "BROADCAST_BYTES", broadcast_threshold)
        assigned_df = index.place(base.vectors, 2, 6)
        assigned_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == (broadcast_threshold == 0)
        assignments.append(dict(assigned_df.select("customer_id", "cells").collect()))
    assert assignments[0] == assignments[1] and len(assignments[0]) == 300


def test_batched_cells_return_same_neighbors_as_single_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_SIZE", 40)
    search = _make_base(spark, 600).approximate_search(NEIGHBOR_COUNT, Settings())
    results = []
    candidate_counts = (
        search.placed.toPandas().cells.str[: search.reach].explode().value_counts()
    )
    for threshold in (0, int(candidate_counts.median()), candidate_counts.max()):
        monkeypatch.setattr(approximate, "CROWD_CANDIDATES", threshold)
        results.append(sorted(search.neighbors().collect()))
    assert (
        results[0] == results[1] == results[2]
        and len(results[0]) == 600 * NEIGHBOR_COUNT
    )


def test_search_handles_duplicate_vectors_and_query_subset(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_SIZE", 40)
    base = _make_base(spark, 900, "if(id % 3 = 0, 0, id)", "id % 2 = 0 AS searches")
    actual = base.lookalikes(NEIGHBOR_COUNT, Settings(approximate=True)).toPandas()
    assert set(actual.customer_id) == set(range(0, 900, 2))
    assert _validate_and_measure_recall(base, actual) >= 0.95 and np.allclose(
        actual.cosine[actual.customer_id % 3 == 0], 1
    )


@pytest.mark.parametrize("size", [0, 1, 30])
def test_recall_is_not_reported_when_all_vectors_are_zero(spark, size):
    search = _make_base(spark, size, "0").approximate_search(NEIGHBOR_COUNT, Settings())
    assert search.neighbors().count() == size * min(NEIGHBOR_COUNT, size - 1)
    assert [
        (row.reach, row.audited_recall) for row in search.recall_curve().collect()
    ] == [(1, None)][:size]
