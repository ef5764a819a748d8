"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

from collections import Counter

import numpy as np

from offerloom.llm import embedding_dedup, nn_descent
from offerloom.llm.embedding_dedup import RecallAuditConfig, embedding_components
from offerloom.llm.frames import Workspace
from offerloom.llm.nn_descent import NNDescentConfig, run_nn_descent, seed_graph
from tests.llm.made_up import smallest_reachable, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors(
    cluster_sizes: list[int], noise: float, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    noise_scale = noise * rng.uniform(0.2, 1, (len(centroids), 1))
    return (centroids + noise_scale * rng.normal(size=centroids.shape)).astype(
        np.float32
    )


def exact_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_edges_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 40)
    vectors = make_clustered_vectors(
        [300, 20, 9, 3] + [2] * 40 + [1] * 600, noise=0.17, seed=0
    )
    # Three interconnected dense clusters, each too large to fit in a neighbor list.
    dense_clusters = (
        np.repeat(make_clustered_vectors([3], noise=0.1, seed=2), 60, axis=0)
        + make_clustered_vectors([1] * 180, noise=0, seed=3) / 1_000
    )
    vectors = np.vstack([vectors, vectors[[0] * 50 + [301, 900]], dense_clusters])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_by_node = smallest_reachable(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    actual = embedding_components(
        table(
            spark,
            zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
            VECTORS_SCHEMA,
        )
    )
    assert sorted(actual.collect()) == [
        (n, adjacency[n].sum(), component_by_node[n], component_by_node[n] == n, 1.0)
        for n in range(len(vectors))
    ]


def test_merges_clusters_bridged_by_one_edge_missing_from_neighbor_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 3)
    # Five dense clusters on an arc. Outliers connect the first three; the fourth is just below the similarity
    # threshold, and the fifth overlaps the first but has a different label.
    cluster_ids = np.repeat(np.arange(5), 30)
    angles = np.array([0, 0.25, 0.5, 0.72, 0])[cluster_ids] + np.arange(150) / 1e6
    angles[[0, 30, 31, 60]] += [0.03, -0.03, 0.03, -0.03]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    labels = cluster_ids // 4
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_by_node = smallest_reachable(range(150), zip(*np.nonzero(adjacency)))
    assert adjacency[cluster_ids[:, None] < cluster_ids].sum() == 2

    def seed_clusters_separately(nodes, *args):
        """Simulate clusters far larger than a leaf, where no window spans two clusters."""
        return seed_graph(
            nodes.selectExpr("node", "vector", "string(div(first_id, 30)) AS pool"),
            *args,
        )

    monkeypatch.setattr(embedding_dedup, "seed_graph", seed_clusters_separately)
    actual = embedding_components(
        table(spark, zip(range(150), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA)
    )
    assert sorted(actual.collect()) == [
        (n, adjacency[n].sum(), component_by_node[n], component_by_node[n] == n, 1.0)
        for n in range(150)
    ]


def test_nn_descent_recovers_missed_edges_and_grows_full_neighbor_lists(spark):
    vectors = make_clustered_vectors([12] * 20, noise=0.05, seed=1)
    rows = ((n, "", vector) for n, vector in enumerate(vectors.tolist()))
    nodes = table(spark, rows, "node bigint, pool string, vector array<float>")
    low_recall_config = NNDescentConfig(neighbors=3, trees=2, leaf_size=1)
    with Workspace(spark, "test") as workspace:
        initial_graph = workspace.save(seed_graph(nodes, None, low_recall_config, 0))
        assert initial_graph.filter(low_recall_config.is_link).count() < 0.6 * 240 * 11
        assert (
            run_nn_descent(nodes, initial_graph, low_recall_config, workspace)
            .filter(low_recall_config.is_link)
            .count()
            >= 0.99 * 240 * 11
        )


def test_nn_descent_reprocesses_only_changed_neighborhoods(spark, monkeypatch):
    # Pairs that have already converged, plus twelve near-duplicates initially connected in a ring.
    vectors = make_clustered_vectors([12] + [2] * 200, noise=0.05, seed=4)
    rows = ((n, "", vector) for n, vector in enumerate(vectors.tolist()))
    nodes = table(spark, rows, "node bigint, pool string, vector array<float>")
    edges = [
        (n, (n + 1) % 12 if n < 12 else n ^ 1, 0.99, 1, 6) for n in range(len(vectors))
    ]
    initial_graph = table(
        spark, edges, f"{nn_descent.EDGE_SCHEMA}, place int, room int"
    )
    input_counts = []
    original_local_join = nn_descent._introduce

    def local_join_spy(candidates, *args):
        input_counts.append(candidates.count())
        return original_local_join(candidates, *args)

    monkeypatch.setattr(nn_descent, "_introduce", local_join_spy)
    with Workspace(spark, "test") as workspace:
        assert (
            run_nn_descent(nodes, initial_graph, NNDescentConfig(), workspace).count()
            == 12 * 11 + 400
        )
    assert input_counts[0] > 800 and max(input_counts[1:]) <= 12 * 12


def test_audit_reports_recall_and_falls_back_to_exact_graph_when_low(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "NODES_PER_BLOCK", 60)
    vectors = make_clustered_vectors([12] * 20, noise=0.05, seed=1)
    embeddings = table(
        spark,
        ((n, vector, 0) for n, vector in enumerate(vectors.tolist())),
        VECTORS_SCHEMA,
    )
    low_recall_config = NNDescentConfig(trees=1, leaf_size=1, most_steps=0)
    actual = embedding_components(
        embeddings, low_recall_config, RecallAuditConfig(least_recall=0)
    ).collect()
    assert (
        abs(actual[0].audited_recall - sum(row.n_links for row in actual) / (240 * 11))
        < 1e-9
    )
    assert actual[0].audited_recall < 0.5
    actual = embedding_components(
        embeddings, low_recall_config, RecallAuditConfig(probes=0, attempts=1)
    )
    assert sorted(actual.collect()) == [
        (n, 11, n - n % 12, n % 12 == 0, 1.0) for n in range(240)
    ]


def test_cosine_threshold_is_inclusive_and_recall_is_null_without_probes(spark):
    embeddings = table(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0] * 4, 0)], VECTORS_SCHEMA
    )
    actual = embedding_components(
        embeddings, NNDescentConfig(threshold=0.5), RecallAuditConfig(probes=0)
    )
    assert sorted(actual.collect()) == [(1, 1, 1, True, None), (2, 1, 1, False, None)]


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    connected_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [3e38, 1e36], 1),
        (None, [1e-44, 0.0], 1),
    ]
    actual = embedding_components(
        with_conflicting_columns(
            table(spark, isolated_rows + connected_rows, VECTORS_SCHEMA)
        )
    )
    expected = [(n, 0, n, True) for n, _, _ in isolated_rows] + [
        (n, 3, 30, n == 30) for n, _, _ in connected_rows
    ]
    assert Counter(row[:4] for row in actual.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], VECTORS_SCHEMA)).collect() == []
