"""Test Poisson resampling against the analytic distribution, and the resulting source proportions."""

import math
from collections import Counter

import numpy as np
import pytest

from offerloom.llm.mixing import (
    MixtureConfig,
    mix_sources,
    poisson_quantile,
    compute_source_rates,
    with_poisson_cdf,
)
from tests.llm.made_up import has_python_udf, table, with_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 3_000.0])
def test_poisson_quantiles_match_analytic_cdf(spark, rate):
    levels = np.linspace(0.0001, 0.9999, 500)
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(4_000)
    ]
    draws_df = table(
        spark, ((rate, level) for level in levels.tolist()), "rate double, luck double"
    )
    quantiles_df = draws_df.join(
        with_poisson_cdf(draws_df.select("rate").distinct()), "rate"
    ).selectExpr(poisson_quantile("luck"))
    assert (
        sorted(row[0] for row in quantiles_df.collect())
        == np.searchsorted(np.cumsum(pmf), levels).tolist()
    )


def test_copies_per_document_match_brute_force(spark):
    rows = [
        (n, "x" * (n % 50), ["hot", "hot", "rare", None][n % 4]) for n in range(400)
    ] + [(400, "x" * 10**6, "long")]
    docs = table(spark, rows, SOURCE_DOCS_SCHEMA).selectExpr(
        "*", "'x' AS copy_no", "'x' AS shuffle_key"
    )
    hashes = dict(docs.selectExpr("doc_id", "xxhash64(1, doc_id)").collect())
    sizes = Counter()
    expected = []
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    for row in rows:
        rate = (
            9
            * sizes.total()
            / math.sqrt(sizes[row[2]])
            / sum(map(math.sqrt, sizes.values()))
        )
        uniform_draw = ((hashes[row[0]] % 2**64 >> 12) + 0.5) / 2**52
        pmf = math.exp(-rate)
        copies = 0
        while (uniform_draw := uniform_draw - pmf) > 0:
            expected.append((*row, copies))
            copies += 1
            pmf *= rate / copies
    assert Counter(
        row[:4] for row in mix_sources(docs, MixtureConfig(epochs=9)).collect()
    ) == Counter(expected)
    assert (*rows[-1], 0) in expected


def test_source_rates_match_hand_computed_values(spark):
    docs = table(
        spark,
        [(1, "x" * 89, "big"), (2, "x" * 8, None), (3, None, None)],
        SOURCE_DOCS_SCHEMA,
    )
    actual = {
        row.source: (row.target_share, row.rate)
        for row in compute_source_rates(docs).collect()
    }
    assert actual == {
        "big": pytest.approx((0.75, 75 / 90)),
        None: pytest.approx((0.25, 2.5)),
    }


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(spark):
    source_expr = "CASE WHEN id < 3 THEN 'tiny' WHEN id < 500 THEN 'unlisted' WHEN id > 1500 THEN 'hot' END AS source"
    docs = spark.range(6_000).selectExpr("id AS doc_id", "'text' AS text", source_expr)
    config = MixtureConfig({"hot": 2, "tiny": 1, None: 1, "absent": 5}, epochs=2)
    actual = mix_sources(docs, config).collect()
    assert Counter(row.source for row in actual) == pytest.approx(
        {"hot": 6_000, "tiny": 3_000, None: 3_000}, rel=0.06
    )
    assert [row.shuffle_key for row in actual] == sorted(
        {row.shuffle_key for row in actual}
    )
    copies = Counter(row.doc_id for row in actual)
    assert {(row.doc_id, row.copy_no) for row in actual} == {
        (n, k) for n in copies for k in range(copies[n])
    }
    assert mix_sources(docs.repartition(7), config).collect() == actual


def test_samples_duplicate_rows_independently_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        table(
            spark, [(1, "", "a")] * 900 + [(None, None, "b")] * 900, SOURCE_DOCS_SCHEMA
        )
    )
    mixed_df = mix_sources(docs, with_order=False)
    assert mixed_df.columns == docs.columns and not has_python_udf(mixed_df)
    counts = Counter(row.source for row in mixed_df.collect())
    assert (
        counts == pytest.approx({"a": 900, "b": 900}, rel=0.12) and counts["a"] != 900
    )


def test_handles_empty_mixtures_and_rejects_negative_weights(spark):
    assert mix_sources(table(spark, [], SOURCE_DOCS_SCHEMA)).collect() == []
    assert (
        mix_sources(
            table(spark, [(1, "x" * 1_000_000, "a")], SOURCE_DOCS_SCHEMA),
            MixtureConfig({"b": 1}),
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})
