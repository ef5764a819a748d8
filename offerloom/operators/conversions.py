"""Reported conversions, with three levels of product code normalization.

``filter_exact_product_codes`` only trims whitespace and is used to label the training data. ``get_clean_pairs``
normalizes every known spelling. ``get_raw_pairs`` does no cleaning, so backtests also reflect data quality issues.
"""

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_PRODUCT_KEY, PRODUCT_NAMES, PRODUCTS
from offerloom.functions.cleaning import product_code_of, strip
from offerloom.functions.sql import (
    with_columns,
    named,
    in_list,
    select_columns,
    map_value,
)
from offerloom.operators.reshape import product_slot_expr


def _coded(conversions: DataFrame, code_expr: str) -> DataFrame:
    return with_columns(conversions, product_code=code_expr).filter(
        "customer_id IS NOT NULL AND product_code IS NOT NULL"
    )


def filter_exact_product_codes(conversions: DataFrame) -> DataFrame:
    """Return conversions whose trimmed product value is a catalog code, keeping duplicates."""
    return _coded(conversions, strip("product_converted")).filter(
        in_list("product_code", PRODUCTS)
    )


def clean_conversions(conversions: DataFrame) -> DataFrame:
    """Return scored products' conversions with a normalized ``product_code``. Keeps duplicates; supports streaming."""
    return _coded(conversions, product_code_of("product_converted"))


def get_clean_pairs(conversions: DataFrame) -> DataFrame:
    """Return the distinct (customer, product) pairs from ``clean_conversions``."""
    return clean_conversions(conversions).select(CUSTOMER_PRODUCT_KEY).distinct()


def get_raw_pairs(conversions: DataFrame) -> DataFrame:
    """Return the distinct (customer, product) pairs as reported, so only exact product codes can match an offer."""
    return (
        _coded(conversions, "product_converted").select(CUSTOMER_PRODUCT_KEY).distinct()
    )


def aggregate_converted_products(conversions: DataFrame) -> DataFrame:
    """Aggregate each customer's converted products into the ``taken`` bitmask. Supports streaming."""
    return conversions.groupBy("customer_id").agg(
        *named(taken=f"bit_or(shiftleft(1, {product_slot_expr('product_code')}))")
    )


def conversion_summary(conversions: DataFrame) -> DataFrame:
    """Count conversions and distinct converting customers per product."""
    count_exprs = named(
        conversions="count(*)", unique_customers="count(DISTINCT customer_id)"
    )
    summary = (
        filter_exact_product_codes(conversions)
        .groupBy("product_code")
        .agg(*count_exprs)
    )
    with_product_name = with_columns(
        summary, product_name=map_value("product_code", PRODUCT_NAMES)
    )
    return select_columns(
        with_product_name,
        "product_code",
        "product_name",
        "conversions",
        "unique_customers",
    )
