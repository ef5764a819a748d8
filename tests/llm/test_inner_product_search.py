"""Test top-k inner product search against brute-force pairwise scoring. All vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm import inner_product_search
from offerloom.llm.inner_product_search import SearchConfig, top_inner_products
from offerloom.llm.norm_scan import NO_THRESHOLD, Vectors, find_top_k_in_tile
from tests.llm.made_up import (
    EMBEDDINGS_SCHEMA,
    table,
    make_invalid_vectors,
    with_conflicting_columns,
)


def brute_force(
    queries: list[tuple], candidates: list[tuple], count: int, exclude_self: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-int(query @ point), n)
            for n, point in candidates
            if not (exclude_self and n == query_id)
        )
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scores[:count], 1)
        ]
    return sorted(results)


def scan(
    points: np.ndarray, head_dims: int, count: int, query_count: int
) -> tuple[list[tuple], int]:
    vectors = Vectors.of(
        np.arange(len(points)),
        points,
        np.linalg.svd(points, full_matrices=False)[2][:head_dims].T,
    )
    thresholds = np.tile([NO_THRESHOLD, 0], (query_count, 1))
    hits, scored_pair_count = find_top_k_in_tile(
        vectors.take(slice(query_count)), thresholds, vectors, count, True
    )
    return sorted(zip(*hits)), scored_pair_count


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 0, 1, -1, 2, 10**8, 10**8 + 1, -(10**8)])] * 3),
        min_size=1,
        max_size=60,
    ),
    st.integers(0, 3),
    st.integers(1, 4),
)
def test_tile_top_k_matches_brute_force(points, head_dims, count):
    rows = list(enumerate(np.array(points)))
    expected = sorted(
        (query_id, n, score) for query_id, _, n, score in brute_force(rows, rows, count)
    )
    assert scan(np.array(points), head_dims, count, len(points))[0] == expected


@pytest.mark.parametrize(
    "spread, heads", [(0, 56), (1, 0)], ids=["by partial sums", "by length"]
)
def test_each_bound_prunes_most_pairs(spread, heads):
    rng = np.random.default_rng(0)
    points = np.floor(
        rng.normal(0, 8, (20_000, 64)) * rng.lognormal(0, spread, (20_000, 1))
    ).astype(int)
    assert scan(points, heads, 5, 50)[1] < 0.2 * 50 * len(points)


@pytest.mark.parametrize("small_tiles", [False, True])
@pytest.mark.parametrize("spread", [0, 2])
def test_results_match_brute_force(spark, monkeypatch, small_tiles, spread):
    if small_tiles:
        monkeypatch.setattr(inner_product_search, "VALUES_PER_BLOCK", 6 * 40)
        monkeypatch.setattr(inner_product_search, "FEWEST_PER_BAND", 50)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0, 0.05, (600, 6)) * rng.lognormal(0, spread, (600, 1))
    ).astype(np.float32)
    vectors[::3], vectors[10::100] = vectors[0], 0
    valid_rows = [*enumerate(vectors.tolist()), (20, vectors[20].tolist())]
    invalid_rows = [*enumerate(make_invalid_vectors(6), 1_000), (None, [9.0] * 6)]
    embeddings = with_conflicting_columns(
        table(
            spark,
            [(*row, None) for row in [*valid_rows, *invalid_rows]],
            EMBEDDINGS_SCHEMA,
        )
    )
    embeddings = embeddings.selectExpr(
        "*", "1 AS rank", "2 AS query_id", "3 AS point", "4 AS band"
    )

    points = [
        (n, np.floor(64 * np.array(vector)).astype(int)) for n, vector in valid_rows
    ]
    actual = top_inner_products(
        embeddings.filter("vec_id % 10 = 0"), embeddings, SearchConfig(count=7)
    )
    assert sorted(map(tuple, actual.collect())) == brute_force(
        points[:600:10], points, 7
    )


def test_returns_all_candidates_when_fewer_than_k_even_with_negative_scores(spark):
    candidates = table(
        spark, [(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0)], EMBEDDINGS_SCHEMA
    )
    actual = top_inner_products(
        table(spark, [(1, [-1.0, 0.0], 0)], EMBEDDINGS_SCHEMA),
        candidates,
        SearchConfig(5, 2, False),
    )
    assert sorted(map(tuple, actual.collect())) == [(1, 1, 2, -2), (1, 2, 1, -4)]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    single_vector_df = table(spark, [(0, [1.0], 0)], EMBEDDINGS_SCHEMA)
    for inputs in [
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ]:
        actual = top_inner_products(*inputs)
        assert (
            actual.collect() == []
            and dict(actual.dtypes) == inner_product_search.RESULT_COLUMNS
        )
