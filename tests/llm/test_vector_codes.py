"""Test product quantization against a brute-force reference. All vectors are synthetic."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm.orchard import NeighborLists
from offerloom.llm.queries import embedding_codes
from offerloom.llm.vector_codes import (
    QuantizationConfig,
    codebooks_to_df,
    fit_codebooks,
    read_codebooks,
)
from tests.llm.made_up import (
    EMBEDDINGS_SCHEMA,
    table,
    make_invalid_vectors,
    with_conflicting_columns,
)

_POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=50
).map(np.array)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(
        np.floor(1024 * np.array([row[1] for row in rows])).astype(int), 4
    ):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            assignments = squared_distances(subvectors, codebook).argmin(axis=1)
            for index in set(assignments):
                codebook[index] = subvectors[assignments == index].sum(
                    axis=0
                ) // np.count_nonzero(assignments == index)
        distances = squared_distances(subvectors, codebook)
        codebooks = [*codebooks, codebook]
        codes = [*codes, distances.argmin(axis=1)]
        errors = errors + distances.min(axis=1)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    encoded_rows = zip(rows, np.transpose(codes).tolist(), errors)
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(_POINTS, _POINTS)
def test_search_returns_nearest_centroid_with_lowest_index(points, centroids):
    actual = NeighborLists.of(centroids).nearest(points)
    distances = squared_distances(points, centroids)
    assert (actual.entry == distances.argmin(axis=1)).all() and (
        actual.distance == distances.min(axis=1)
    ).all()


def test_search_prunes_most_centroids_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1_000, 1_000, (256, 4))
    points = centroids[rng.integers(256, size=2_000)] + rng.integers(
        -20, 20, (2_000, 4)
    )
    assert NeighborLists.of(centroids).nearest(points).measured.mean() < 64


@pytest.mark.parametrize("count", [3, 900])
def test_codes_match_brute_force(spark, tmp_path, count):
    vectors = np.random.default_rng(1).normal(0, 0.02, (count, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [
        (n, vector, [None, 1, 1, 2][n % 4]) for n, vector in enumerate(vectors.tolist())
    ]
    rows += [rows[1], (1, [0.0] * 8, 1), (None, [9_000.0] * 8, 2)]
    invalid_rows = [(-n, vector, 1) for n, vector in enumerate(make_invalid_vectors(8))]
    df = with_conflicting_columns(
        table(spark, [*rows, *invalid_rows], EMBEDDINGS_SCHEMA)
    ).selectExpr("*", "1 AS code", "2 AS error")
    df.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert Counter(
        map(tuple, embedding_codes(spark, str(tmp_path)).collect())
    ) == Counter(brute_force(rows))


def test_saved_codebooks_decode_with_reported_reconstruction_error(spark, out):
    vectors = np.random.default_rng(2).normal(size=(80, 5)).astype(np.float32)
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            [(n, v, 0) for n, v in enumerate(vectors.tolist())],
            EMBEDDINGS_SCHEMA,
        )
    )
    fitted = fit_codebooks(
        embeddings_df, QuantizationConfig(scale=16, parts=3, entries=9)
    )
    codebooks = read_codebooks(out.write("codebooks", codebooks_to_df(spark, fitted)))
    assert codebooks.digest == fitted.digest
    rows = codebooks.decode(codebooks.encode(embeddings_df)).collect()
    assert len(rows) == 80 and {(len(row.code), row.whole) for row in rows} == {
        (3, "x")
    }
    for row in rows:
        assert (
            (
                np.floor(16 * np.array(row.decoded))
                - np.floor(16 * np.array(row.embedding))
            )
            ** 2
        ).sum() == row.error
    assert (
        codebooks.decode(spark.sql("SELECT binary(NULL) AS code")).first().decoded
        is None
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1), (2, [], None)], [(1, [3e38] * 4, 1)]]
)
def test_returns_no_codes_without_valid_vectors(spark, tmp_path, rows):
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert embedding_codes(spark, str(tmp_path)).collect() == []
