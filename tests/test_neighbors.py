"""Neighbour searches against comparing every pair."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom import Settings
from offerloom.catalog import FLAG_COLUMNS
from offerloom.operators import boxes, cells, kernels, neighbors
from offerloom.operators.kernels import (
    Block,
    VectorLayout,
    search_above_thresholds,
    nearest_in_block,
)
from offerloom.plans.lookalikes import Base
from offerloom.plans.similarity import queries
from tests import brute_force

# Few distinct entries give many copies, ties, near-ties and vectors of length 0.
_ENTRIES = st.sampled_from([0.0, 0.0, 1.0, -1.0, 2.0, 1.0001, 0.3])


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(_ENTRIES, min_size=3, max_size=3), st.integers(3, 4), st.booleans()
        ),
        min_size=1,
    ),
    st.integers(1, 4),
    st.booleans(),
)
def test_a_block_ranks_like_brute_force(rows, count, with_levels):
    numbers, places, is_candidate = zip(*rows)
    levels = pa.array([[place] * with_levels for place in places], pa.list_(pa.int32()))
    block = Block(pa.array(numbers), levels, VectorLayout(width=5, level_value=0.5))
    candidates = np.flatnonzero(is_candidate)
    similar = brute_force.cosines(pd.DataFrame(block.dense()))

    searcher, rank, neighbor, cosine = nearest_in_block(
        block, np.arange(len(rows)), candidates, count
    )
    expected = [
        (row, place, other)
        for row in range(len(rows))
        for place, other in enumerate(
            brute_force.nearest(similar, row, candidates, count), 1
        )
    ]
    assert sorted(zip(searcher, rank, neighbor)) == expected
    assert cosine == pytest.approx(similar.to_numpy()[searcher, neighbor])

    floors = np.resize([-2.0, 0.0, 0.5, 1.0], len(rows))
    with patch.multiple(boxes, BOX_SIZE=2, CONTENDERS_AT_ONCE=3):
        found = search_above_thresholds(
            block, np.arange(len(rows)), candidates, count, floors
        )
    reaching = [
        edge
        for edge in expected
        if similar.loc[edge[0], edge[2]].round(9) >= floors[edge[0]]
    ]
    assert sorted(zip(*found[:3])) == reaching


def _make_tile(size: int) -> tuple[pa.Table, Block]:
    numbers = np.random.default_rng(0).normal(size=(size, 3)).round(1)
    ids = np.arange(size)
    vectors = {"numbers": numbers.tolist(), "levels": [[3]] * size}
    tile = pa.table(
        {
            "search_group": ["cluster"] * size,
            "customer_id": ids,
            "holdings": ids % 64,
            **vectors,
        }
    )
    return tile, Block.of(tile, VectorLayout(width=4, level_value=0.5))


def test_a_tile_with_more_searchers_takes_no_more_memory():
    peaks = []
    for size in (10_000, 40_000):
        tile, block = _make_tile(size)
        tracemalloc.start()
        parts = kernels.iter_neighbor_batches(
            block, np.arange(size), np.arange(200), 50
        )
        sizes = [
            len(batch)
            for found in parts
            for batch in kernels.to_edge_batches(tile, found)
        ]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sum(sizes) == 50 * size and max(sizes) <= kernels.EDGES_PER_BATCH
    assert peaks[1] < 1.1 * peaks[0]


@pytest.mark.parametrize("count", [3, 100])
def test_parts_do_not_change_the_neighbours(monkeypatch, count):
    monkeypatch.setattr(kernels, "SEARCHERS_PER_PART", 300)
    monkeypatch.setattr(kernels, "CANDIDATES_PER_PART", 70)
    arguments = _make_tile(1_000)[1], np.arange(1_000), np.arange(0, 1_000, 2), count
    found = [
        edge
        for part in kernels.iter_neighbor_batches(*arguments)
        for edge in zip(*part)
    ]
    assert sorted(found) == sorted(zip(*nearest_in_block(*arguments)))


def _validate_and_measure_recall(found: pd.DataFrame, sql, count: int) -> float:
    """Check that everyone has ``count`` distinct others in true order, and return the share of true neighbours."""
    similar = brute_force.cosines(brute_force.vectors(sql, "uncapped_value"))
    assert set(found.customer_id) == set(similar.index)
    hits = 0
    for customer, rows in found.sort_values("neighbor_rank").groupby("customer_id"):
        assert list(rows.neighbor_rank) == list(range(1, count + 1))
        assert list(rows.neighbor_id) == brute_force.nearest(
            similar, customer, set(rows.neighbor_id), count
        )
        cosines = similar.loc[customer, rows.neighbor_id].to_numpy()
        assert np.allclose(rows.similarity, cosines.clip(0))
        hits += np.count_nonzero(
            cosines >= np.sort(similar.loc[customer].drop(customer))[-count] - 1e-6
        )
    return hits / len(found)


def test_searching_in_waves_does_not_change_the_neighbours(spark, monkeypatch):
    flags = [f"0 AS {flag}" for flag in FLAG_COLUMNS.values()]
    circle = spark.range(400).selectExpr(
        "id AS customer_id", *flags, "sin(id % 300) AS x", "cos(id % 300) AS y"
    )
    base = Base.of(circle, "none", Settings())
    edge = ("customer_id", "neighbor_rank", "neighbor_id")
    in_one_wave = sorted(base.neighbors(5).select(*edge).collect())
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TILE", 50)
    assert sorted(base.neighbors(5).select(*edge).collect()) == in_one_wave


def _quantile_capped_vectors(sql) -> pd.DataFrame:
    matrix = brute_force.vectors(sql, "capped_value")
    capped = (
        sql.result("capped_features")
        .to_pandas()
        .pivot(index="customer_id", columns="feature")
        .quantile_value
    )
    weights = (
        sql.result("feature_selection")
        .to_pandas()
        .set_index("column_name")
        .group_weight[capped.columns]
    )
    matrix[capped.columns] = ((capped - capped.mean()) / capped.std(ddof=0)).fillna(
        0
    ) * np.sqrt(weights)
    return matrix
