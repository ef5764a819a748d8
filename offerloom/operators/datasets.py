"""The dataset registry. Datasets are independent customer bases that are delivered together but never mixed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from offerloom.functions.sql import constant_array, named, select_columns
from offerloom.operators.reshape import union_with_label


def dataset_metadata(registry: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add each dataset's ``raw_customer_count`` to the registry, or null if it has no demographics."""
    customer_counts = demographics.groupBy("dataset").agg(
        *named(raw_customer_count="count(DISTINCT customer_id)")
    )
    return registry.join(customer_counts, "dataset", "left")


def find_missing_inputs(
    registry: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each registered dataset's total ``row_count`` and, in ``lacking``, the tables that have no rows for it."""
    combined = union_with_label(
        {name: df.select("dataset") for name, df in tables.items()}, "input"
    )
    input_counts = combined.groupBy("dataset", "input").count()
    delivered = input_counts.groupBy("dataset").agg(
        *named(delivered="collect_list(input)", row_count="sum(count)")
    )
    missing_inputs = (
        f"array_except({constant_array(tables)}, coalesce(delivered, array()))"
    )
    return select_columns(
        registry.join(delivered, "dataset", "left"),
        "dataset",
        "row_count",
        lacking=missing_inputs,
    )
