"""Feature stage: save the cleaned feature tables so that the scoring stages never read raw events."""

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_MONTH_KEY
from offerloom.operators import spine
from offerloom.operators.clicks import build_click_features
from offerloom.operators.codes import CategoryEncoder
from offerloom.operators.holdings import holdings_long
from offerloom.operators.propensity import propensity_long
from offerloom.operators.reshape import pack
from offerloom.operators.segments import with_segment_key
from offerloom.operators.transactions import build_transaction_features
from offerloom.plans import monthly
from offerloom.presets import DIGITAL_INTENT_WEIGHTS, TRANSACTION_INTEREST_WEIGHTS
from offerloom.sources import schemas
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

REQUIRED_INPUTS = (*monthly.HYBRID_INPUTS, schemas.LOGINS, schemas.METADATA)
FEATURE_TABLES = (
    "customer_features",
    "propensity_long",
    "holdings_long",
    "txn_product_features",
    "click_product_features",
)
CATALOG_TABLE = "product_catalog"


def run(inputs: Inputs, out: TableFolder) -> None:
    """Save the feature tables, category encodings and catalog. Fail fast if an input or required column is missing."""
    inputs.open(*REQUIRED_INPUTS)
    raw = {name: inputs.table(name) for name in REQUIRED_INPUTS}
    with out.saving() as save:
        save(
            "txn_product_features",
            lambda: build_transaction_features(raw[schemas.TRANSACTIONS]),
        )
        save(
            "click_product_features", lambda: build_click_features(raw[schemas.CLICKS])
        )
        save("propensity_long", lambda: propensity_long(raw[schemas.PROPENSITY]))
        save("holdings_long", lambda: holdings_long(raw[schemas.HOLDINGS]))
        save(CATALOG_TABLE, raw[schemas.METADATA])
        encoder = CategoryEncoder(raw[schemas.DEMOGRAPHICS], schemas.CATEGORY_COLUMNS)
        save("lookup_codes", encoder.dictionary())
        save("customer_features", monthly.build_profile_features(inputs, encoder))


def load_customer_months(feature_folder: TableFolder) -> DataFrame:
    """Build the customer-month rows to score from the saved feature tables. Raise if a table is missing."""
    customers, propensity, holdings, transactions, clicks = feature_folder.read_all(
        *FEATURE_TABLES
    )
    return spine.build_model_months(
        pack(propensity, CUSTOMER_MONTH_KEY, ["propensity_score"], fill="NULL"),
        pack(holdings, CUSTOMER_MONTH_KEY, ["has_product"]),
        pack(transactions, CUSTOMER_MONTH_KEY, TRANSACTION_INTEREST_WEIGHTS),
        pack(clicks, CUSTOMER_MONTH_KEY, DIGITAL_INTENT_WEIGHTS),
        with_segment_key(customers),
    )


def load_saved_catalog(folder: TableFolder) -> DataFrame | None:
    """Return the catalog saved by a stage, or None if there is none, in which case the default product names apply."""
    return folder.read(CATALOG_TABLE) if folder.has(CATALOG_TABLE) else None
