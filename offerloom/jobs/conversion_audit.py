"""Validate reported conversions before they are used as labels: known customer, expected month, product not held."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.functions.cleaning import product_code_of
from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    select_columns,
)
from offerloom.operators.conversions import clean_conversions
from offerloom.operators.holdings import in_month, pack_holdings
from offerloom.operators.reshape import product_slot_expr
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS, DEMOGRAPHICS, HOLDINGS
from offerloom.sources.table_folder import TableFolder

# Rules are evaluated in order; the first match determines the verdict.
AUDIT_RULES = {
    "unknown_customer": "is_known IS NULL",
    "undated": "first_date IS NULL",
    "outside_month": "trunc(first_date, 'month') != conversion_month",
    "no_holdings": "has_product IS NULL",
    "already_held": f"has_product[{product_slot_expr('product_code')}] = 1",
    "new": "true",
}


def audit_conversions(
    conversions: DataFrame,
    holdings: DataFrame,
    demographics: DataFrame,
    feature_month: str,
) -> DataFrame:
    """Return the report count, earliest conversion date and verdict for each reported customer-product pair."""
    aggregations = named(report_count="count(*)", first_date="min(conversion_date)")
    pairs = (
        clean_conversions(conversions).groupBy(*CUSTOMER_PRODUCT_KEY).agg(*aggregations)
    )
    known_customers = select_columns(
        demographics, "customer_id", is_known="true"
    ).distinct()
    month_holdings = pack_holdings(in_month(holdings, feature_month)).select(
        "customer_id", "has_product"
    )
    joined = pairs.join(known_customers, "customer_id", "left").join(
        month_holdings, "customer_id", "left"
    )
    enriched = with_columns(
        joined, conversion_month=f"add_months(date({literal(feature_month)}), 1)"
    )
    return select_columns(
        enriched,
        *pairs.columns,
        verdict=case_when(
            (condition, literal(name)) for name, condition in AUDIT_RULES.items()
        ),
    )


def set_aside(conversions: DataFrame) -> DataFrame:
    """Return the rows that lack a customer ID or a scored product, with the rejection reason."""
    is_unscored = f"{product_code_of('product_converted')} IS NULL"
    rejection_rules = [
        ("customer_id IS NULL", "'no customer'"),
        (is_unscored, "'no scored product'"),
    ]
    return with_columns(conversions, reason=case_when(rejection_rules)).filter(
        "reason IS NOT NULL"
    )


def product_summary(audited: DataFrame) -> DataFrame:
    """Return each product's pair counts by verdict and the share of pairs that were already held."""
    counts = {name: f"count_if(verdict = {literal(name)})" for name in AUDIT_RULES}
    aggregations = named(
        {"pairs": "count(*)", **counts},
        already_held_share=f"{counts['already_held']} / count(*)",
    )
    return audited.groupBy("product_code").agg(*aggregations)


def run(inputs: Inputs, out: TableFolder, settings: Settings = DEFAULTS) -> DataFrame:
    """Save the audited pairs, rejected rows and summary, and return the pairs. Failed checks do not fail the job."""
    conversions = inputs.open(CONVERSIONS, HOLDINGS, DEMOGRAPHICS).table(CONVERSIONS)
    holdings = inputs.table(HOLDINGS)
    demographics = inputs.table(DEMOGRAPHICS, ["customer_id"])
    with out.saving() as save:
        save("set_aside", set_aside(conversions))
        audited = out.write(
            "audited_conversions",
            audit_conversions(
                conversions, holdings, demographics, settings.feature_month
            ),
        )
        save("product_summary", product_summary(audited))
    return audited


def conversion_audit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit each reported customer-product pair; only 'new' marks a conversion in the month after the feature month."""
    return run(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "conversion-audit"),
        settings,
    )
