"""Tests that exact nearest-neighbor search over a multi-block customer base matches single-block search."""

import pytest

from offerloom import Settings
from offerloom.catalog import FLAG_COLUMNS
from offerloom.operators import kernels, neighbors, whole_base
from offerloom.plans.lookalikes import Base


def _make_base(spark, key: str = "id", query_predicate: str = "true") -> Base:
    """Build a synthetic customer base with 20 features, where a third of the customers share the same vector."""
    flag_exprs = [f"0 AS {flag}" for flag in FLAG_COLUMNS.values()]
    feature_exprs = [
        f"xxhash64({dim}, if(id % 3 = 0, 0, id)) / 9e18 AS x{dim}" for dim in range(20)
    ]
    customers_df = spark.range(240).selectExpr(
        f"{key} AS customer_id",
        *flag_exprs,
        *feature_exprs,
        f"{query_predicate} AS searches",
    )
    return Base.of(customers_df, "none", Settings())


@pytest.mark.parametrize(
    "key, searches, count",
    [("id", "true", 90), ("'C' || id", "id % 7 = 0", 4), ("id", "false", 4)],
)
def test_multi_block_search_matches_single_block_search(
    spark, monkeypatch, key, searches, count
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    base = _make_base(session, key, searches)
    single_block_df = base.neighbors(count)
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TILE", 70)
    monkeypatch.setattr(neighbors, "SEARCHERS_PER_TILE", 150)
    multi_block_df = base.neighbors(count)
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert sorted(multi_block_df.collect()) == sorted(single_block_df.collect())


def test_vectors_are_not_shuffled_to_tiles(spark, monkeypatch, capsys):
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TILE", 70)
    _make_base(spark).neighbors(4).explain("formatted")
    [exchange_section] = [
        section
        for section in capsys.readouterr().out.split("\n\n")
        if ") Exchange" in section
    ]
    assert "numbers" not in exchange_section and "packed" not in exchange_section


def test_block_pairs_are_joined_once_when_all_rows_are_queries(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TILE", 70)
    _make_base(spark).neighbors(4).explain("formatted")
    [join_section] = [
        section
        for section in capsys.readouterr().out.split("\n\n")
        if ") CartesianProduct" in section
    ]
    assert " < other_pack" in join_section


def test_small_top_k_is_exact_when_blocks_share_partitions(spark, monkeypatch):
    base = _make_base(spark)
    single_block_rows = sorted(base.neighbors(5).collect())
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_TILE", 50)
    monkeypatch.setattr(kernels, "PATCH_SIZE", 12)
    monkeypatch.setattr(whole_base, "FEWEST_TASKS_PER_CORE", 1)
    assert sorted(base.neighbors(5).collect()) == single_block_rows
