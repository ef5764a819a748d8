"""Helpers for reshaping DataFrames.

Per-product data comes in two layouts. A *long* table has one row per product. A *packed* table has one row per
customer, or customer and month, and stores each per-product measure in an array with one slot per product, in
catalog order. Joins and shuffles run on packed tables, which have a sixth of the rows; outputs use the long layout.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from offerloom.catalog import PRODUCTS
from offerloom.functions.arithmetic import total
from offerloom.functions.sql import (
    array_expr,
    with_columns,
    literal,
    named,
    select_columns,
    quoted,
)
from offerloom.operators.ordering import window_clause

SLOTS = range(len(PRODUCTS))

# Takes a FILTER clause (possibly empty) and returns named expressions that apply it to each aggregate function.
Measures = Callable[[str], Mapping[str, str]]


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``, which must be a total order within each key.

    Spark also applies the window group limit before the shuffle, so each map task emits one row per key regardless
    of the number of duplicates.
    """
    row_number_col = "repeat_no".ljust(max(map(len, df.columns)) + 1, "_")
    return (
        with_columns(df, {row_number_col: f"row_number() {window_clause(keys, order)}"})
        .filter(f"{row_number_col} = 1")
        .drop(row_number_col)
    )


def left_join_all(
    base_df: DataFrame, other_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join DataFrames that each have one row per key.

    The inputs are already partitioned by the join keys, so a sort-merge join needs no extra shuffle. The hint also
    stops Spark from broadcasting based on a size estimate.
    """
    return reduce(
        lambda acc, df: acc.join(df.hint("merge"), list(keys), "left"),
        other_dfs,
        base_df,
    )


def melt(
    df: DataFrame, id_cols: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per input row and named expression."""
    if not value_exprs:
        return select_columns(df, *id_cols, feature="''", value="string(NULL)").filter(
            "false"
        )
    return select_columns(df, *id_cols, **value_exprs).unpivot(
        list(id_cols), None, "feature", "value"
    )


def pack_by_product(expr_fn: Callable[[str], str]) -> str:
    """Build a packed column expression by applying ``expr_fn`` to each product code."""
    return array_expr(map(expr_fn, PRODUCTS))


def pack_by_slot(expr_fn: Callable[[int], str]) -> str:
    """Build a packed column expression by applying ``expr_fn`` to each slot index."""
    return array_expr(map(expr_fn, SLOTS))


def product_slot_expr(product_code: str) -> str:
    """Return an expression for a product's 0-based index in the catalog."""
    return f"(find_in_set({product_code}, '{','.join(PRODUCTS)}') - 1)"


def product_bitmask(flags: Iterable[str]) -> str:
    """Return an expression that encodes one 0/1 flag per product slot as an integer bitmask."""
    return total(f"{flag} * {1 << slot}" for slot, flag in enumerate(flags))


def bitmask_contains(bitmask: str, slot: int | str) -> str:
    """Return an expression that is 1 if the bitmask contains the product at ``slot``, otherwise 0."""
    return f"(shiftright({bitmask}, {slot}) & 1)"


def aggregate_packed(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    measure_names: Iterable[str] | None = None,
    fill: str = "0",
) -> DataFrame:
    """Aggregate rows with a ``product_code`` directly into a packed table.

    Includes all measures unless ``measure_names`` selects a subset. Null results are replaced with ``fill``.
    """
    exprs_by_slot = [measures(f"FILTER (WHERE slot = {slot})") for slot in SLOTS]
    packed_exprs = {
        name: array_expr(f"coalesce({exprs[name]}, {fill})" for exprs in exprs_by_slot)
        for name in measure_names or exprs_by_slot[0]
    }
    return (
        with_columns(df, slot=product_slot_expr("product_code"))
        .groupBy(*keys)
        .agg(*named(packed_exprs))
    )


def pack(
    long_df: DataFrame, keys: Sequence[str], columns: Collection[str], fill: str = "0"
) -> DataFrame:
    """Convert from long to packed layout, using ``fill`` for missing products and null values."""
    return aggregate_packed(
        long_df,
        keys,
        lambda filter_clause: {
            name: f"max({name}) {filter_clause}" for name in columns
        },
        fill=fill,
    )


def unpack(packed_df: DataFrame) -> DataFrame:
    """Convert from packed to long layout without a shuffle, adding ``product_code`` and taking its slot from each array."""
    column_exprs = {
        name: (
            f"get({quoted(name)}, slot)" if dtype.startswith("array") else quoted(name)
        )
        for name, dtype in packed_df.dtypes
    }
    exploded = packed_df.selectExpr(
        "*", f"posexplode({pack_by_product(literal)}) AS (slot, product_code)"
    )
    return select_columns(exploded, "product_code", **column_exprs)


def to_product_matrix(
    packed_df: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Expand a packed measure into one column per product, named by its lower-case code."""
    product_exprs = {
        code.lower(): f"double({measure}[{slot}])" for slot, code in enumerate(PRODUCTS)
    }
    return select_columns(packed_df, *keys, **product_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Combine named DataFrames with ``union_all``, recording each row's source name in ``label_col``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs_by_name.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(summaries)
    return unioned.agg(
        *named({name: f"max({quoted(name)})" for name in unioned.columns})
    )
