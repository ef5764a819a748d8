"""Derive customer product holdings from monthly account counts."""

from pyspark.sql import DataFrame

from offerloom.catalog import (
    COUNT_COLUMNS,
    CUSTOMER_MONTH_KEY,
    CUSTOMER_MONTH_PRODUCT_KEY,
    CUSTOMER_PRODUCT_KEY,
    FLAG_COLUMNS,
    PRODUCTS,
)
from offerloom.functions.arithmetic import indicator
from offerloom.functions.cleaning import finite_or_null, month_text
from offerloom.functions.sql import with_columns, named, select_columns
from offerloom.operators.reshape import get_first_per_key, pack_by_product, unpack


def clean_holdings(holdings: DataFrame) -> DataFrame:
    """Keep rows with a customer ID and a valid snapshot month, and add ``month_period``."""
    is_valid = "customer_id IS NOT NULL AND snap_year BETWEEN 1000 AND 9999 AND snap_month BETWEEN 1 AND 12"
    return with_columns(
        holdings.filter(is_valid), month_period=month_text("snap_year", "snap_month")
    )


def in_month(holdings: DataFrame, month: str | None) -> DataFrame:
    """Filter to a YYYY-MM month in a way that allows predicate pushdown. Return no rows if ``month`` is None."""
    if month is None:
        return holdings.filter("false")
    year, month_number = map(int, month.split("-"))
    return holdings.filter(f"snap_year = {year} AND snap_month = {month_number}")


def holding_flag_exprs() -> dict[str, str]:
    """Return a 0/1 flag expression per product. Any positive account count, including 0.5, counts as held."""
    return {
        FLAG_COLUMNS[code]: indicator(f"{finite_or_null(COUNT_COLUMNS[code])} > 0")
        for code in PRODUCTS
    }


def select_holding_flags(holdings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``customer_id``, ``row_no``, any extra columns and the holding flags."""
    return select_columns(
        holdings, "customer_id", "row_no", *extra_columns, **holding_flag_exprs()
    )


def get_flags_for_month(holdings: DataFrame, month: str) -> DataFrame:
    """Return the holding flags from each customer's first row in the given month."""
    return select_holding_flags(
        get_first_per_key(clean_holdings(in_month(holdings, month)), ["customer_id"])
    )


def take_ups(holdings: DataFrame, month: str, next_month: str) -> DataFrame:
    """Return the customer-product pairs whose flag changes from 0 in ``month`` to 1 in ``next_month``."""
    before, after = (
        select_columns(
            get_flags_for_month(holdings, period),
            "customer_id",
            **{name: pack_by_product(FLAG_COLUMNS.get)},
        )
        for name, period in {"before": month, "after": next_month}.items()
    )
    return (
        unpack(before.join(after, "customer_id"))
        .filter("before < after")
        .select(CUSTOMER_PRODUCT_KEY)
    )


def pack_holdings(holdings: DataFrame) -> DataFrame:
    """Return packed ``product_count`` and ``has_product`` per customer-month.

    Account counts are truncated toward zero, so 0.5 does not count as held.
    """

    def truncated_count_expr(code: str) -> str:
        count = f"coalesce({finite_or_null(COUNT_COLUMNS[code])}, 0D)"
        return f"if({count} < 0, ceil({count}), floor({count}))"

    return select_columns(
        get_first_per_key(clean_holdings(holdings), CUSTOMER_MONTH_KEY),
        *CUSTOMER_MONTH_KEY,
        product_count=pack_by_product(truncated_count_expr),
        has_product=pack_by_product(
            lambda code: indicator(f"{finite_or_null(COUNT_COLUMNS[code])} >= 1")
        ),
    )


def holdings_long(holdings: DataFrame) -> DataFrame:
    """Return the output of ``pack_holdings`` in long format, with one row per customer, month and product."""
    return select_columns(
        unpack(pack_holdings(holdings)),
        *CUSTOMER_MONTH_PRODUCT_KEY,
        "product_count",
        "has_product",
    )


def get_latest_holdings(holdings: DataFrame) -> DataFrame:
    """Return the holding flags from the first row of each customer's latest month. Supports streaming DataFrames."""
    flags = select_columns(
        clean_holdings(holdings),
        "customer_id",
        "month_period",
        "row_no",
        **holding_flag_exprs(),
    )
    # Bitwise NOT reverses the sort order of row_no, so the max struct is the first row of the latest month.
    latest_expr = f"max(struct(month_period, ~row_no AS earliness, row_no, {', '.join(FLAG_COLUMNS.values())}))"
    latest = flags.groupBy("customer_id").agg(*named(current=latest_expr))
    return latest.select("customer_id", "current.*").drop("earliness")
