"""Propensity scores from an upstream model. These rows determine which customers and months are scored."""

from pyspark.sql import DataFrame

from offerloom.catalog import (
    CUSTOMER_MONTH_KEY,
    CUSTOMER_MONTH_PRODUCT_KEY,
    PROPENSITY_COLUMNS,
)
from offerloom.functions.cleaning import finite_or_null
from offerloom.functions.sql import select_columns
from offerloom.operators.customers import deduplicate_customer_months
from offerloom.operators.reshape import pack_by_product, unpack


def pack_propensity(propensity: DataFrame) -> DataFrame:
    """Pack the supplied scores into a ``propensity_score`` array per customer and month; NaN and infinities become null."""
    scores_expr = pack_by_product(lambda code: finite_or_null(PROPENSITY_COLUMNS[code]))
    return select_columns(
        deduplicate_customer_months(propensity),
        *CUSTOMER_MONTH_KEY,
        propensity_score=scores_expr
    )


def propensity_long(propensity: DataFrame) -> DataFrame:
    """Return ``pack_propensity`` output in long format, with one row per customer, month and product."""
    return select_columns(
        unpack(pack_propensity(propensity)),
        *CUSTOMER_MONTH_PRODUCT_KEY,
        "propensity_score"
    )
