"""Exact Spearman rank correlation for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import with_running_totals, with_range_buckets
from offerloom.runtime import materialize


def compute_spearman(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and Spearman ``correlation`` over the rows with non-null ``x`` and ``y``.

    The correlation is null if either column is constant. Ties get their average rank. Only distinct values are
    ranked, and the sums use exact integer arithmetic.
    """
    pairs = materialize(
        df.dropna(subset=["x", "y"])
        .groupBy(*group_columns, "x", "y")
        .agg(*named(weight="count(*)"))
    )
    values = pairs.selectExpr(
        *group_columns,
        "weight",
        inline_rows({"axis": literal(axis), "value": axis} for axis in "xy"),
    )
    partition_columns = [*group_columns, "axis"]
    join_key = [*group_columns, "axis", "value"]
    values = values.groupBy(*join_key).agg(
        *named(weight="sum(weight)", uses="count(*)")
    )
    ranked = with_running_totals(
        with_range_buckets(values, join_key),
        partition_columns,
        "value",
        {"so_far": "weight"},
    )
    # Use 2 * average rank - 1, which is an integer whose mean equals the group size.
    rank_lookup = SkewAwareLookup(
        select_columns(ranked, *join_key, "uses", rank="2 * so_far - weight"),
        join_key,
        "uses",
    )
    for axis in "xy":
        joined = rank_lookup.attach(with_columns(pairs, axis=literal(axis), value=axis))
        pairs = with_columns(joined, {axis: "CAST(rank AS DECIMAL(38, 0))"}).select(
            pairs.columns
        )

    size = "CAST(sum(weight) AS DECIMAL(38, 0))"
    moment = f"double(sum(weight * {{}} * {{}}) - {size} * {size} * {size})".format
    correlation = (
        f"try_divide({moment('x', 'y')}, sqrt({moment('x', 'x')} * {moment('y', 'y')}))"
    )
    return pairs.groupBy(*group_columns).agg(
        *named(size="sum(weight)", correlation=correlation)
    )
