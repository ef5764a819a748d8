"""The customer-month spine: the base table for all scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offerloom.catalog import (
    CUSTOMER_MONTH_KEY,
    CUSTOMER_MONTH_PRODUCT_KEY,
    PRODUCT_NAMES,
    PRODUCTS,
)
from offerloom.functions.sql import (
    with_columns,
    named,
    in_list,
    select_columns,
    map_value,
)
from offerloom.operators.cooccurrence import with_portfolio
from offerloom.operators.reshape import left_join_all, pack_by_product, unpack

CATALOG_COLUMNS = (
    "product_name",
    "product_family",
    "product_category",
    "digital_journey_available",
    "typical_customer_segment",
)
# Customer features used by the scoring rules.
RULE_PROFILE_COLUMNS = (
    "age",
    "risk_profile_score",
    "monthly_income_proxy",
    "campaign_exposure_count_90d",
    "total_txn_count",
    "avg_monthly_balance_proxy",
    "login_count_30d",
    "salary_credit_flag",
    "occupation",
    "tier_map",
    "persona",
    "lifestage",
)
SEGMENT_CODES = ("persona_code", "income_band_code", "lifestage_code")


def join_customer_months(base_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Left join tables with one row per customer and month, packed or scalar, onto ``base_df``.

    Unmatched or null values from the other tables are filled with 0, except in string columns, which stay null.
    """
    fill_exprs = {
        name: f"coalesce({name}, {pack_by_product(lambda _: '0') if dtype.startswith('array') else '0'})"
        for df in other_dfs
        for name, dtype in df.dtypes
        if name not in CUSTOMER_MONTH_KEY and dtype != "string"
    }
    return with_columns(
        left_join_all(base_df, other_dfs, CUSTOMER_MONTH_KEY), fill_exprs
    )


def build_model_months(
    propensity_df: DataFrame, holdings_df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Enrich the packed customer-month propensities with holdings, ``portfolio`` and the columns of ``other_dfs``."""
    # The portfolio needs a shuffle by customer, which is cheapest while the rows are still narrow.
    return join_customer_months(
        with_portfolio(join_customer_months(propensity_df, holdings_df)), *other_dfs
    )


def with_standard_name(long_df: DataFrame) -> DataFrame:
    return with_columns(long_df, product_name=map_value("product_code", PRODUCT_NAMES))


def with_catalog(long_df: DataFrame, metadata_df: DataFrame | None) -> DataFrame:
    """Add catalog metadata for each product, falling back to the standard name where the catalog has none."""
    if metadata_df is None:
        return with_standard_name(long_df)
    catalog_df = (
        metadata_df.filter(in_list("product_code", PRODUCTS))
        .groupBy("product_code")
        .agg(*named({name: f"min({name})" for name in CATALOG_COLUMNS}))
    )
    # Safe to broadcast: at most one row per scored product.
    enriched_df = long_df.join(broadcast(catalog_df), "product_code", "left")
    return with_columns(
        enriched_df,
        product_name=f"coalesce(product_name, {map_value('product_code', PRODUCT_NAMES)})",
    )


def build_product_spine(months_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Unpack the output of ``join_customer_months`` into model-ready long format, with catalog metadata."""
    measures = [name for name, dtype in months_df.dtypes if dtype.startswith("array")]
    long_df = with_catalog(unpack(months_df), metadata_df)
    return select_columns(
        long_df,
        *CUSTOMER_MONTH_PRODUCT_KEY,
        *measures,
        *RULE_PROFILE_COLUMNS,
        *SEGMENT_CODES,
        *CATALOG_COLUMNS,
    )
