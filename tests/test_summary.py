"""Tests for table summary statistics, validated against NumPy. All data is synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from offerloom import Settings
from offerloom.operators import outliers, summary
from offerloom.operators.summary import MEDIAN, QuantileBound, Summary
from offerloom.operators.vectors import FeatureSpace
from offerloom.plans import lookalikes
from offerloom.plans.preparation.queries import weighted_feature_matrix
from tests.sql_checks import assert_same_rows

ROWS = 300
FENCES = [QuantileBound(0.25, 1.5), QuantileBound(0.75, 1.5)]
TAILS = [QuantileBound(0.01), QuantileBound(0.99)]


def _make_edge_case_columns() -> dict[str, list]:
    rng = random.Random(3)
    columns = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(ROWS)],
        "one bucket": [1e6 + rng.expovariate(1) for _ in range(ROWS - 7)],
        "nested": [
            5.0 + rng.random() * 10 ** -rng.randint(2, 9) for _ in range(ROWS - 100)
        ],
        "mostly copies": [0.1] * 200 + [0.1001, 0.0999, -0.0, 0.0, math.inf, math.nan],
        "mostly null": [1.0, 2.0, 4.0, 8.0],
        "all null": [],
    }
    return {
        name: values + [None] * (ROWS - len(values)) for name, values in columns.items()
    }


@pytest.mark.parametrize("most_parts", [summary.MOST_PARTS, 16])
def test_quantiles_caps_and_capped_moments_match_numpy(spark, monkeypatch, most_parts):
    monkeypatch.setattr(summary, "MOST_PARTS", most_parts)
    columns = _make_edge_case_columns()
    df = spark.createDataFrame(
        pa.table({name: pa.array(x, pa.float64()) for name, x in columns.items()})
    )
    for name, distribution in Summary.of(
        df, list(columns), [], FENCES + TAILS, 40
    ).distributions.items():
        values = np.array(columns[name], float)
        finite_values = values[np.isfinite(values)]
        values[~np.isfinite(values)] = (
            np.median(finite_values) if len(finite_values) else 0
        )
        p01, p25, p50, p75, p99 = np.quantile(values, [0.01, 0.25, 0.5, 0.75, 0.99])
        iqr_fences = p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25)
        expected = [values.min(), p50, values.max(), *iqr_fences, p01, p99]
        assert [
            distribution.at(bound)
            for bound in (QuantileBound(0), MEDIAN, QuantileBound(1), *FENCES, *TAILS)
        ] == pytest.approx(expected, 1e-12)
        for bounds, caps in ((FENCES, iqr_fences), (TAILS, (p01, p99))):
            capped = values.clip(*caps)
            assert distribution.moments(*map(distribution.at, bounds)) == pytest.approx(
                (capped.mean(), capped.std()), 1e-8
            ), name


def test_categorical_columns_require_between_two_and_max_levels(spark):
    column_exprs = {
        "one": "if(id < 9, 'a', NULL)",
        "two": "CASE id % 4 WHEN 0 THEN 'Missing' WHEN 1 THEN '' END",
        "five": "if(id < 20, string(id % 5), NULL)",
        "six": "string(id % 6)",
        "many": "string(id)",
    }
    df = spark.range(1_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    expected = {
        "two": {"Missing": 750, "": 250},
        "five": dict.fromkeys("01234", 4) | {"Missing": 980},
    }
    assert (
        Summary.of(df, [], list(column_exprs), [], max_levels=5).level_sizes == expected
    )


def test_feature_space_statistics_match_direct_computation(spark, bank):
    customers_df = lookalikes.customers(bank)
    actual_df = FeatureSpace.fit(customers_df, ["none"], Settings()).statistics(spark)
    assert_same_rows(
        actual_df.toArrow(),
        outliers.compute_feature_statistics(customers_df)
        .select(actual_df.columns)
        .toArrow(),
    )


def test_feature_matrix_runs_at_most_ten_spark_jobs(spark, bank_dir):
    spark.sparkContext.setJobGroup("matrix", "the feature matrix")
    weighted_feature_matrix(spark, bank_dir).write.format("noop").mode("append").save()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("matrix")) <= 10
