"""Build campaigns from one month's hybrid scores: a contact list per product, or one offer per customer.

Each month's tables are written to a subfolder named after the month, so a rerun does not affect other months.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY, PRODUCTS
from offerloom.errors import InputError
from offerloom.operators import campaigns
from offerloom.operators.conversions import get_clean_pairs
from offerloom.plans.monthly import score_feature_month
from offerloom.runtime import store_with_row_count, materialize, row_count
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS
from offerloom.sources.table_folder import TableFolder

CUSTOMERS_PER_DEFAULT_OFFER = 10


def build_contact_lists(
    inputs: Inputs, out: TableFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each product's full contact list and gains by decile, and return the lists. Conversions are optional."""
    month_folder = out.subfolder(settings.feature_month)
    conversions_df = get_clean_pairs(inputs.optional(CONVERSIONS))
    contacts_df = month_folder.write(
        "contact_lists",
        campaigns.contact_lists(score_feature_month(inputs, settings), conversions_df),
    )
    month_folder.write("gains", campaigns.gains(contacts_df))
    return contacts_df


def allocate(
    inputs: Inputs,
    out: TableFolder,
    settings: Settings = DEFAULTS,
    capacities: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write the allocation and capacity usage, and return the allocation. Each capacity defaults to 10% of customers."""
    capacities = dict(capacities or {})
    if not set(capacities) <= set(PRODUCTS) or min(capacities.values(), default=0) < 0:
        raise InputError(
            f"a capacity must be 0 or more, and belong to one of {', '.join(PRODUCTS)}"
        )
    scores_df = score_feature_month(inputs, settings).select(
        *CUSTOMER_PRODUCT_KEY, "has_product", "hybrid_score"
    )
    scores_df = store_with_row_count(materialize, scores_df)
    month_folder = out.subfolder(settings.feature_month)
    customer_count = row_count(scores_df) // len(PRODUCTS)
    capacities = (
        dict.fromkeys(PRODUCTS, -(-customer_count // CUSTOMERS_PER_DEFAULT_OFFER))
        | capacities
    )
    allocation_df = month_folder.write(
        "allocation", campaigns.allocate_offers(scores_df, capacities)
    )
    month_folder.write(
        "capacity_use", campaigns.capacity_use(scores_df, allocation_df, capacities)
    )
    return allocation_df


def campaign_list_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each product's eligible customers in contact order, with cumulative conversions at each rank."""
    return build_contact_lists(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "campaigns"),
        settings,
    )


def offer_allocation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    capacities: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each customer's allocated offer under capacity constraints, or the reason none was allocated."""
    return allocate(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "allocation"),
        settings,
        capacities,
    )
