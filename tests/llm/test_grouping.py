"""Test connected components, bucket linking and other shared operations against reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from offerloom.llm import buckets, frames, shared_keys
from offerloom.llm.components import connected_components
from offerloom.llm.frames import (
    Workspace,
    salted_join,
    filter_by_keys,
    sample_per_class,
)
from offerloom.llm.replicas import RowHasher
from offerloom.runtime import get_shared_dir
from offerloom.sources.files import entries
from tests.llm.made_up import smallest_reachable, table


def groups(component_by_node: dict) -> set[frozenset]:
    components = {
        frozenset(n for n in component_by_node if component_by_node[n] == c)
        for c in set(component_by_node.values())
    }
    return {component for component in components if len(component) > 1}


def test_components_handle_chains_stars_self_loops_and_duplicate_edges(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 300)]
        + [(500, 500), (7, 6), (7, 6)]
    )
    with Workspace(spark, "test") as workspace:
        actual = dict(
            connected_components(
                table(spark, edges, "a bigint, b bigint"), workspace
            ).collect()
        )
    assert groups(actual) == {frozenset(range(41)), frozenset(range(100, 300))}
    assert not [
        name
        for name in entries(spark, get_shared_dir(spark))
        if name.startswith("test-")
    ]


def test_link_within_buckets_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_SIDE", 16)
    rng = random.Random(1)
    value_by_node = {node: rng.randrange(600) for node in range(120)}
    members = [
        (bucket, node, 0, (value_by_node[node],))
        for node in value_by_node
        for bucket in {node % 2, rng.randrange(6)}
    ]
    candidate_pairs = {
        (x[1], y[1]) for x, y in combinations(members, 2) if x[0] == y[0]
    }
    expected = smallest_reachable(
        value_by_node,
        (
            p
            for p in candidate_pairs
            if abs(value_by_node[p[0]] - value_by_node[p[1]]) <= 4 and sum(p) % 5
        ),
    )

    with Workspace(spark, "test") as workspace:
        members = workspace.save(
            table(
                spark,
                members,
                "bucket bigint, node bigint, rank int, sketch struct<value int>",
            )
        )
        match_condition = "abs(x.value - y.value) <= 4"
        verify = lambda pairs: pairs.filter("(a + b) % 5 != 0")
        assert groups(
            dict(
                buckets.link_within_buckets(
                    members, match_condition, verify, workspace
                ).collect()
            )
        ) == groups(expected)


def test_large_bucket_is_merged_with_linear_number_of_comparisons(spark):
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs

    with Workspace(spark, "test") as workspace:
        columns = ("0L AS bucket", "id AS node", "0 AS rank", "struct(id) AS sketch")
        members = workspace.save(spark.range(3_000).selectExpr(*columns))
        actual = buckets.link_within_buckets(members, "true", verify, workspace)
        assert actual.groupBy("component").count().first()["count"] == 3_000
    assert sum(pair_counts) == 2_999


@pytest.mark.parametrize("budget", [0, 1_000_000])
def test_filter_by_keys_is_null_safe_with_and_without_broadcast(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", budget)
    docs = table(spark, [(1, "a"), (2, "b"), (None, "c")])
    keys = table(spark, [(1,), (None,)], "id bigint")
    assert {
        row.text for row in filter_by_keys(docs, "doc_id", keys, "left_semi").collect()
    } == {"a", "c"}
    assert {
        row.text for row in filter_by_keys(docs, "doc_id", keys, "left_anti").collect()
    } == {"b"}


@pytest.mark.parametrize("how, uses", [("inner", "count"), ("left", None)])
def test_salted_join_spreads_skewed_key_across_partitions(
    spark, monkeypatch, how, uses
):
    monkeypatch.setattr(frames, "ROWS_PER_SLICE", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS key", "id"
    )
    lookup_df = skewed_df.filter("key < 400").groupBy("key").count()
    actual = (
        salted_join(skewed_df, lookup_df, "key", how, uses)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert len({row.task for row in actual if row.key == 0}) == 4


def test_components_handle_high_degree_node_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SLICE", 50)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    edges = table(
        spark, [(n, 0) for n in range(1, 200)] + [(300, 301)], "a bigint, b bigint"
    )
    with Workspace(spark, "test") as workspace:
        actual = dict(connected_components(edges, workspace).collect())
    assert groups(actual) == {frozenset(range(200)), frozenset({300, 301})}


def test_find_shared_keys_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "KEYS_AT_ONCE", 500)
    # About a third of the nodes share one skewed key, which occurs only once in the last partition.
    skewed_key_expr = "if(id < 700 OR id = 1999, -1, 10000 + id)"
    keys_expr = f"if(id = 5, array(), array(xxhash64({skewed_key_expr}), xxhash64(id % 1500), xxhash64(id, id)))"
    node_keys = spark.range(2_000, numPartitions=4).selectExpr(
        "id AS node", f"{keys_expr} AS keys"
    )
    postings = [(key, node) for node, keys in node_keys.collect() for key in keys]
    key_counts = Counter(key for key, _ in postings)
    expected = sorted(posting for posting in postings if key_counts[posting[0]] > 1)
    assert sorted(shared_keys.find_shared_keys(node_keys, 6_000).collect()) == expected


def test_samples_are_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 20 THEN 'usual' END AS kind"
    )
    first, second = (
        set(sample_per_class(df.repartition(n), "id", "kind", 50).collect())
        for n in (1, 5)
    )
    assert first == second
    assert (
        sorted((row.kind, row.class_size) for row in first)
        == [("rare", 7)] * 7 + [("usual", 4_979)] * 50
    )


def test_row_hashes_are_unique_and_independent_of_payload(spark):
    hasher = RowHasher(
        table(
            spark, [(1, "a")] * 700 + [(1, "b"), (None, "c"), (None, None), (2, "a")]
        ),
        seed=0,
    )
    wide_hashes, narrow_hashes = (
        {row.row_hash for row in hasher.table(payload).collect()}
        for payload in ("struct(*)", "1")
    )
    assert wide_hashes == narrow_hashes and len(wide_hashes) == 704
