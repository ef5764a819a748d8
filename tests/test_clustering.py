"""Test k-means and the PCA projection against their defining properties and NumPy."""

import numpy as np
import pytest

from offerloom import Settings
from offerloom.catalog import FLAG_COLUMNS
from offerloom.plans.clusters import queries
from offerloom.plans.lookalikes import Base


@pytest.mark.parametrize(
    "rare, clusters, sizes",
    [(3, 6, [1, 1, 1, 1_997]), (0, 6, [2_000]), (3, 1, [2_000])],
)
def test_cluster_count_is_min_of_k_and_distinct_vector_count(
    spark, rare, clusters, sizes
):
    flags = [
        f"int(id = {index} AND id < {rare}) AS {flag}"
        for index, flag in enumerate(FLAG_COLUMNS.values())
    ]
    customers_df = spark.range(2_000).selectExpr(
        "id AS customer_id", *flags, "1D AS age"
    )
    settings = Settings(clusters=clusters)
    assert (
        sorted(Base.of(customers_df, "iqr", settings).clustering(settings).sizes)
        == sizes
    )
