"""Running totals, sampling and nth-row selection without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from offerloom.functions.sql import with_columns, named, select_columns
from offerloom.runtime import materialize

# Number of leading hex digits of the sampling hash used as the bucket key: 65,536 evenly sized buckets per group.
LOT_DIGITS = 4


def window_clause(partition_cols: Sequence[str], order: str | None = None) -> str:
    """Build an OVER clause covering the whole partition or, if ``order`` is given, all rows up to the current one."""
    frame = f" ORDER BY {order} ROWS UNBOUNDED PRECEDING" if order else ""
    return (
        f"OVER (PARTITION BY {', '.join(partition_cols)}{frame})"
        if partition_cols
        else f"OVER ({frame})"
    )


def with_range_buckets(table: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and materialize the table, adding a roughly balanced ``bucket`` for ``with_running_totals``."""
    return materialize(
        with_columns(table.repartitionByRange(*order), bucket="spark_partition_id()")
    )


def with_running_totals(
    table: DataFrame,
    group_cols: Sequence[str],
    order: str,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add running totals within each group, including the current row.

    ``table`` must have a ``bucket`` column of bounded cardinality that is non-decreasing in ``order``. Totals are
    computed within each bucket and offset by the sum of the preceding buckets.
    """
    bucket_keys = [*group_cols, "bucket"]
    bucket_sums = table.groupBy(*bucket_keys).agg(
        *named({name: f"sum({expr})" for name, expr in value_exprs.items()})
    )
    offset_exprs = {
        f"{name}_start": f"sum({name}) {window_clause(group_cols, 'bucket')} - {name}"
        for name in value_exprs
    }
    running_exprs = {
        name: f"{name}_start + sum({expr}) {window_clause(bucket_keys, order)}"
        for name, expr in value_exprs.items()
    }
    return select_columns(
        table.join(
            select_columns(bucket_sums, *bucket_keys, **offset_exprs), bucket_keys
        ),
        *table.columns,
        **running_exprs,
    )


def draw(seed: int) -> str:
    """Return a seeded hash expression for ``customer_id``. Samples and splits order customers by this hash, then id."""
    return f"md5(concat('{seed}|', customer_id))"


def is_sampled_expr(seed: int) -> str:
    """Return a predicate for customers at or before their group's (``last_draw``, ``last_customer``) cutoff."""
    return f"({draw(seed)} < last_draw OR ({draw(seed)} = last_draw AND customer_id <= last_customer))"


def compute_sample_cutoffs(
    customers: DataFrame, group_col: str, sample_size: str, seed: int
) -> DataFrame:
    """Compute the cutoff that selects exactly ``sample_size`` customers from each group.

    ``sample_size`` is a SQL expression over ``group_size`` that evaluates to between 1 and that size. Returns one row
    per group with ``group_size``, ``last_draw`` and ``last_customer``.
    """
    hashed = with_columns(
        select_columns(customers, group_col, "customer_id", draw=draw(seed)),
        lot=f"left(draw, {LOT_DIGITS})",
    )
    cutoffs = get_nth_per_group(hashed, group_col, "draw, customer_id", sample_size)
    return select_columns(
        cutoffs, group_col, "group_size", last_draw="draw", last_customer="customer_id"
    )


def get_nth_per_group(
    rows: DataFrame, group_col: str, order: str, place: str
) -> DataFrame:
    """Return the row at 1-based position ``place`` in each group that has enough rows.

    Adds ``group_size``, which the ``place`` expression may reference. ``rows`` must have a bucket column named ``lot``
    that is non-decreasing in ``order``. Row counts identify the bucket containing the target row, and only that
    bucket is sorted.
    """
    bucket_counts = with_columns(
        rows.groupBy(group_col, "lot").agg(*named(lot_size="count(*)")),
        group_size=f"sum(lot_size) {window_clause([group_col])}",
        before=f"sum(lot_size) {window_clause([group_col], 'lot')} - lot_size",
    )
    target_buckets = with_columns(bucket_counts, wanted=f"{place} - before").filter(
        "wanted BETWEEN 1 AND lot_size"
    )
    ranked = with_columns(
        rows.join(target_buckets, [group_col, "lot"]),
        place=f"row_number() {window_clause([group_col, 'lot'], order)}",
    )
    return select_columns(ranked.filter("place = wanted"), *rows.columns, "group_size")
