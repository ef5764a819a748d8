"""Test the code paths for large or skewed inputs by lowering their size thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest

from offerloom.operators import codes, distinct, lookup, neighbors, ordering, quantiles
from offerloom.plans.clusters import queries as clusters
from offerloom.plans.features import queries as features
from offerloom.plans.similarity import queries as similarity
from tests import brute_force
from tests.sql_checks import assert_same_rows

QUANTILES = {"p0": 0.0, "p01": 0.01, "p25": 0.25, "p50": 0.5, "p80": 0.8, "p100": 1.0}


def _make_edge_case_groups() -> dict[str, list]:
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(300)],
        "one_bucket": [1e9 + rng.random() for _ in range(300)],
        "nested": [5.0 + rng.random() * 10 ** -rng.randint(4, 13) for _ in range(300)],
        "mostly_copies": [7.0] * 200 + [7.001, 6.999, -0.0, 0.0],
        "mostly_null": [None] * 50 + [1.0, 2.0, 4.0, 8.0],
        "all_null": [None] * 3,
    }
    small_groups = {
        f"{n}+{m}": [float(2**i) for i in range(n)] + [None] * m
        for n in range(1, 6)
        for m in range(4)
    }
    return groups | small_groups


@pytest.mark.parametrize("sort_limit", [quantiles.SORT_LIMIT, 32])
@pytest.mark.parametrize("imputed", [False, True])
def test_quantiles_match_numpy(spark, monkeypatch, sort_limit, imputed):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", sort_limit)
    groups = _make_edge_case_groups()
    df = spark.createDataFrame(
        [(name, x) for name in groups for x in groups[name]], "name string, x double"
    )
    actual = quantiles.describe(df, ["x"], QUANTILES, ["name"], imputed).collect()
    assert sorted(row.name for row in actual) == sorted(groups)
    for row in actual:
        values = [x for x in groups[row.name] if x is not None]
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(groups[row.name]) - len(values),
        )
        expected = [None] * len(QUANTILES)
        if values:
            filled = values + [np.median(values)] * row.missing_count * imputed
            expected = pytest.approx(
                np.quantile(filled, list(QUANTILES.values())), rel=1e-13, abs=0
            )
        assert [row[name] for name in QUANTILES] == expected, row.name


def test_lookup_over_broadcast_threshold_broadcasts_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 150)
    facts_df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    count_lookup = lookup.SkewAwareLookup(
        facts_df.filter("key < 400").groupBy("key").count(), ["key"], "count"
    )
    assert not count_lookup.is_small
    expected_df = facts_df.join(count_lookup.table, "key", "left").select(
        "id", "key", "count"
    )
    assert_same_rows(count_lookup.attach(facts_df).toArrow(), expected_df.toArrow())


def test_join_with_empty_lookup_returns_nulls(spark):
    empty_lookup = lookup.SkewAwareLookup(
        spark.range(5).filter("id < 0").groupBy("id").count(), ["id"], "count"
    )
    assert [row["count"] for row in empty_lookup.attach(spark.range(2)).collect()] == [
        None,
        None,
    ]


def test_reference_sample_is_exact_with_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "LOT_DIGITS", 1)
    customers_df = spark.range(900).selectExpr(
        "id AS customer_id", "if(id < 20, 'small', 'large') AS cluster"
    )
    sampled_df = neighbors.with_reference_sample(
        customers_df, "cluster", 333, seed=42
    ).filter("is_reference")
    expected = [*range(20), *brute_force.sort_by_seeded_hash(range(20, 900))[:333]]
    assert sorted(row.customer_id for row in sampled_df.collect()) == sorted(expected)


SMALL_TILES = [
    (neighbors, "SEARCHERS_PER_TILE", 40),
    (neighbors, "CANDIDATES_PER_TILE", 30),
]


def test_category_codes_grow_past_three_digits(spark):
    cities_df = spark.createDataFrame(
        pa.table({"city": [f"town {i:04d}" for i in range(1_001)]})
    )
    encoded = (
        codes.CategoryEncoder(cities_df, ["city"])
        .encode(cities_df)
        .orderBy("city")
        .collect()
    )
    assert [encoded[i].city_code for i in (0, 998, 999, 1_000)] == [
        "CITY_001",
        "CITY_999",
        "CITY_1000",
        "CITY_1001",
    ]


def test_encoding_expression_does_not_grow_with_column_count(spark, capsys):
    columns = ["text", "entries", "codes", "city"]
    df = spark.createDataFrame(
        pa.table(dict.fromkeys(columns, ["é", " é\t", "a", "nan", "", None, "UNKNOWN"]))
    )
    encoded_df = codes.CategoryEncoder(df, columns).encode(df.repartition(1))
    assert encoded_df.columns == [*columns, *map(codes.code_column, columns)]
    label_indices = {"é": 3, " é\t": 3, "a": 2}
    for row in encoded_df.collect():
        assert list(row[4:]) == [
            f"{column.upper()}_00{label_indices.get(row[column], 1)}"
            for column in columns
        ]
    encoded_df.select("*").explain()
    assert capsys.readouterr().out.count("trim(") <= 2
