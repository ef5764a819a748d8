"""Queries that return the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import (
    clicks,
    conversions,
    holdings,
    propensity,
    spine,
    transactions,
)
from offerloom.operators.codes import CategoryEncoder
from offerloom.plans import lookalikes, monthly
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources import schemas
from offerloom.sources.inputs import Inputs


def propensity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the input propensity scores to one row per customer, month and product."""
    return propensity.propensity_long(Inputs(spark, data_dir).table(schemas.PROPENSITY))


def holdings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer account count and holding flag per customer, month and product."""
    return holdings.holdings_long(Inputs(spark, data_dir).table(schemas.HOLDINGS))


def txn_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, amount, type and diversity features per customer, month and product."""
    return transactions.build_transaction_features(
        Inputs(spark, data_dir).table(schemas.TRANSACTIONS)
    )


def click_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, funnel depth, time on page and funnel actions per customer, month and product."""
    return clicks.build_click_features(Inputs(spark, data_dir).table(schemas.CLICKS))


def lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding lookup table for all categorical demographic columns."""
    return CategoryEncoder(
        Inputs(spark, data_dir).table(schemas.DEMOGRAPHICS), schemas.CATEGORY_COLUMNS
    ).dictionary()


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encoded features per customer and month from demographics, ledger totals and logins."""
    inputs = Inputs(spark, data_dir).open(
        schemas.DEMOGRAPHICS, schemas.LEDGER, schemas.LOGINS
    )
    return monthly.build_profile_features(
        inputs,
        CategoryEncoder(inputs.table(schemas.DEMOGRAPHICS), schemas.CATEGORY_COLUMNS),
    )


def customer_product_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join propensity, holdings, activity, profile and catalog data into one row per customer, month and product."""
    inputs = Inputs(spark, data_dir).open(
        *monthly.HYBRID_INPUTS, schemas.LOGINS, schemas.METADATA
    )
    monthly_df = monthly.build_monthly_holdings(
        inputs,
        transactions.build_packed_transaction_features(
            inputs.table(schemas.TRANSACTIONS)
        ),
        clicks.build_packed_click_features(inputs.table(schemas.CLICKS)),
        monthly.build_profile_features(inputs, monthly.build_segment_codes(inputs)),
    )
    return spine.build_product_spine(monthly_df, inputs.table(schemas.METADATA))


def customer_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return holdings, demographics and average login and spending metrics for each customer in the latest month."""
    return lookalikes.snapshot(Inputs(spark, data_dir), settings)


def clean_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customer-product conversions, with product names and spelling variants mapped to codes."""
    return conversions.get_clean_pairs(
        Inputs(spark, data_dir).table(schemas.CONVERSIONS)
    )


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions and converted customers per product, using exact product code matches only."""
    return conversions.conversion_summary(
        Inputs(spark, data_dir).table(schemas.CONVERSIONS)
    )
