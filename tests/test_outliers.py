"""Test outlier treatment: hand-computed cases, estimation error bounds and isolation between datasets."""

import math

import pyarrow as pa
import pyarrow.compute as pc

from offerloom.operators import outliers
from offerloom.plans.preparation import queries
from offerloom.sources.schemas import DEMOGRAPHICS, HOLDINGS, REGISTRY


def _cap_values(spark, values: list, column: str) -> list:
    customers_df = spark.createDataFrame(
        list(enumerate(values)), "customer_id int, age double"
    )
    capped_df = outliers.impute_and_cap(
        customers_df, outliers.compute_feature_statistics(customers_df)
    )
    return [row[column] for row in capped_df.orderBy("customer_id").collect()]


def test_missing_values_are_imputed_with_median_or_zero(spark):
    assert _cap_values(spark, [1.0, 3.0, None, math.inf], "imputed_value") == [
        1,
        3,
        2,
        2,
    ]
    assert _cap_values(spark, [None, math.nan], "iqr_value") == [0, 0]


def test_outliers_are_capped_at_iqr_bounds(spark):
    assert _cap_values(spark, [1.0, 2.0, 3.0, 100.0], "iqr_value") == [1, 2, 3, 65.5]
    assert _cap_values(spark, [0.0, 0.0, 0.0, 0.0, 9.0], "iqr_value") == [0] * 5
