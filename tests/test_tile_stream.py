"""Tests that searching tiles incrementally, batch by batch, matches searching each tile in full."""

import numpy as np
import pyarrow as pa
import pytest

from offerloom import Settings
from offerloom.catalog import FLAG_COLUMNS
from offerloom.operators import neighbors
from offerloom.operators.kernels import Block, VectorLayout, nearest_in_block
from offerloom.operators.tile_stream import TILE_ORDER, search_sorted_tiles
from offerloom.plans.lookalikes import Base

_LAYOUT = VectorLayout(width=4, level_value=0.5)
_EDGE_COLUMNS = ["customer_id", "neighbor_rank", "neighbor_id", "cosine"]


def _rows(
    groups: list, tiles: np.ndarray, is_query: np.ndarray, is_candidate: np.ndarray
) -> pa.Table:
    """Build synthetic customers with many duplicate vectors, sorted in the order a task receives them."""
    rng = np.random.default_rng(0)
    ids = rng.permutation(len(groups))
    features = rng.normal(size=(len(groups), 3)).round()
    vector_columns = {
        "customer_id": ids,
        "holdings": ids % 64,
        "numbers": features.tolist(),
        "levels": [[3]] * len(groups),
    }
    search_columns = {
        "search_group": groups,
        "tile": tiles,
        "searches": is_query,
        "is_candidate": is_candidate,
    }
    return pa.table(vector_columns | search_columns).sort_by(
        [(name, "descending") for name in TILE_ORDER]
    )


def _search_untiled(table: pa.Table, layout: VectorLayout, count: int) -> list[tuple]:
    edges = []
    keys = list(zip(table["search_group"].to_pylist(), table["tile"].to_pylist()))
    for tile_key in set(keys):
        tile = table.filter([key == tile_key for key in keys]).sort_by("customer_id")
        sides = (
            np.flatnonzero(tile[flag].to_numpy())
            for flag in ("searches", "is_candidate")
        )
        nearest = nearest_in_block(Block.of(tile, layout), *sides, count)
        ids = tile["customer_id"].to_numpy()
        edges += zip(
            ids[nearest.searcher], nearest.rank, ids[nearest.neighbor], nearest.cosine
        )
    return sorted(edges)


@pytest.mark.parametrize("batch_size", [1, 17, 1_000])
def test_neighbors_are_independent_of_batch_size(batch_size):
    indices = np.arange(360)
    # Tile 1 of each group has no candidates.
    table = _rows(
        ["north", "south", None] * 120,
        indices % 4,
        indices % 7 > 0,
        (indices % 5 < 2) & (indices % 4 != 1),
    )
    batches = table.to_batches(batch_size)
    actual = pa.Table.from_batches(
        search_sorted_tiles([batches[0][:0], *batches], _LAYOUT, 5)
    )
    assert sorted(
        zip(*actual.select(_EDGE_COLUMNS).to_pydict().values())
    ) == _search_untiled(table, _LAYOUT, 5)


def test_query_results_are_emitted_before_next_batch_is_read():
    indices, processed_count, pending_counts = np.arange(2_000), 0, []

    def iter_batches():
        for batch_index, batch in enumerate(
            _rows(
                ["north"] * 2_000, indices * 0, indices >= 0, indices < 50
            ).to_batches(100)
        ):
            pending_counts.append(100 * batch_index - processed_count)
            yield batch

    for edges in search_sorted_tiles(iter_batches(), _LAYOUT, 1):
        processed_count += len(edges)
    assert processed_count == 2_000 and pending_counts == [0] * 20


@pytest.mark.parametrize("candidates_per_tile", [15, 1_000])
def test_clusters_spanning_multiple_batches_are_fully_searched(
    spark, monkeypatch, candidates_per_tile
):
    monkeypatch.setattr(neighbors, "SEARCHERS_PER_TILE", 30)
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TILE", candidates_per_tile)
    session = spark.newSession()
    settings = Settings(neighbors=6, reference_limit=40)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    flag_exprs = [f"0 AS {flag}" for flag in FLAG_COLUMNS.values()]
    customers_df = session.range(300).selectExpr(
        "id AS customer_id", *flag_exprs, "sin(id % 70) AS x", "cos(id % 70) AS y"
    )
    base = Base.of(customers_df, "none", settings)
    clustered_df = base.vectors.selectExpr("*", "int(customer_id % 3) AS cluster")
    sampled_df = neighbors.with_reference_sample(
        clustered_df, "cluster", settings.reference_limit, settings.seed
    )
    actual_df = neighbors.find_neighbors_within_clusters(
        sampled_df, "cluster", base.space, settings
    )
    search_exprs = (
        "cluster AS search_group",
        "0 AS tile",
        "true AS searches",
        "is_reference AS is_candidate",
    )
    expected = _search_untiled(
        sampled_df.selectExpr("*", *search_exprs).toArrow(),
        base.space.layout,
        settings.neighbors,
    )
    assert sorted(map(tuple, actual_df.select(_EDGE_COLUMNS).collect())) == expected
