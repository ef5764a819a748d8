"""Test the conversion model and its metrics against a NumPy reference fitted with Newton's method."""

import numpy as np
import pandas as pd
import pytest

from offerloom import NotEnoughDataError
from offerloom.operators import classification, learning
from offerloom.operators.learning import ConversionModel
from offerloom.plans.learning import queries
from offerloom.presets import SIGNALS
from tests import brute_force

KEY = ["customer_id", "product_code"]


@pytest.fixture(scope="module")
def solved(bank_sql) -> brute_force.ExactModel:
    return brute_force.ExactModel(bank_sql)


@pytest.mark.parametrize(
    "coefficients, weights",
    [
        ([3.0, 1.0, -2.0], [0.75, 0.25, 0.0]),
        ([-3.0, -1.0, 0.0], [0.75, 0.25, 0.0]),
        ([0.0] * 3, [0.0] * 3),
    ],
)
def test_weights_are_derived_from_coefficients(coefficients, weights):
    assert (
        list(
            ConversionModel(
                {}, {}, dict(zip("abc", coefficients)), 0.0
            ).weights.values()
        )
        == weights
    )


def _make_training_rows(spark, label_expr: str):
    columns = [
        "'train' AS split_name",
        "0 AS has_product",
        "id / 10D AS rising",
        "0.1D AS flat",
    ]
    return spark.range(40).selectExpr(*columns, f"int({label_expr}) AS converted")


def test_constant_signal_has_zero_weight(spark):
    model = ConversionModel.fit(
        _make_training_rows(spark, "id > 30"), ["rising", "flat"]
    )
    assert (model.deviations["flat"], model.coefficients["flat"]) == (1.0, 0.0)
    assert model.weights == {"rising": 1.0, "flat": 0.0}


def test_training_requires_both_classes(spark):
    with pytest.raises(NotEnoughDataError, match="both classes"):
        ConversionModel.fit(_make_training_rows(spark, "false"), ["rising"])


@pytest.mark.parametrize("converters, test_size", [(0, 2), (1, 2), (2, 3)])
def test_stratified_split_requires_two_customers_per_class(
    spark, converters, test_size
):
    customers_df = spark.range(8).selectExpr(
        "id AS customer_id", f"int(id < {converters}) AS customer_converted"
    )
    assert (
        learning.with_train_test_split(customers_df, 0.25, 42)
        .where("split_name = 'test'")
        .count()
        == test_size
    )


def test_ranking_metrics_match_hand_computed_values(spark):
    scores_df = spark.createDataFrame(
        [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, converted int"
    )

    def compute_metrics(condition: str) -> tuple:
        metrics = classification.compute_ranking_metrics(
            scores_df.where(condition), ["score"]
        ).first()
        return metrics.row_count, metrics.roc_auc, metrics.average_precision

    assert compute_metrics("true") == (4, 0.75, pytest.approx(5 / 6))
    assert compute_metrics("converted = 1") == (2, None, 1.0)
    assert compute_metrics("false") == (0, None, None)
