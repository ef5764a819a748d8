"""Declared schemas of the raw inputs, and the headers under which their columns may be delivered."""

from offerloom.catalog import COUNT_COLUMNS, CUSTOMER_MONTH_KEY, PROPENSITY_COLUMNS

DEMOGRAPHICS = "customer_demographics"
PROPENSITY = "product_propensity"
HOLDINGS = "product_holdings"
LEDGER = "transaction_aggregates"
LOGINS = "digital_login"
TRANSACTIONS = "raw_transactions"
CLICKS = "digital_clicks"
CONVERSIONS = "product_conversions"
METADATA = "product_metadata"
LANDED_FILES = "landed_files"
REGISTRY = "dataset_registry"

ID_COLUMNS = ("customer_id", "txn_id", "click_id")

# The category columns of the demographics.
CATEGORY_COLUMNS = (
    "gender",
    "constitution_flag",
    "occupation",
    "occ_desc",
    "city",
    "tier_map",
    "persona",
    "lifestage",
    "macro_cluster_persona",
    "pref_lang",
    "state_name",
    "address_type",
    "cust_health",
    "marital_status",
    "income_band",
    "preferred_channel",
    "last_product_shown",
)


def _columns_of_type(kind: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, kind)


_MONTHLY_BASE_SCHEMA = {
    "row_no": "bigint",
    "dataset": "string",
    "customer_id": "bigint",
}

SCHEMAS: dict[str, dict[str, str]] = {
    DEMOGRAPHICS: {
        **_MONTHLY_BASE_SCHEMA,
        "month_period": "string",
        **_columns_of_type(
            "double",
            "age",
            "risk_profile_score",
            "monthly_income_proxy",
            "days_since_last_login",
        ),
        **_columns_of_type(
            "double",
            "campaign_exposure_count_90d",
            "products_ignored_count_90d",
            "total_active_products",
        ),
        "mobile_no": "bigint",
        **_columns_of_type("string", *CATEGORY_COLUMNS, "adviser_notes"),
    },
    PROPENSITY: {
        **_MONTHLY_BASE_SCHEMA,
        "month_period": "string",
        **_columns_of_type("double", *PROPENSITY_COLUMNS.values()),
    },
    HOLDINGS: {
        **_MONTHLY_BASE_SCHEMA,
        "snap_year": "int",
        "snap_month": "int",
        **_columns_of_type("double", *COUNT_COLUMNS.values()),
    },
    LEDGER: {
        **_MONTHLY_BASE_SCHEMA,
        "month_period": "string",
        **_columns_of_type(
            "double",
            "average_ticket_size",
            "total_txn_count",
            "p99_value",
            "total_credit_amount",
        ),
        **_columns_of_type(
            "double", "total_debit_amount", "upi_txn_count", "avg_monthly_balance_proxy"
        ),
        **_columns_of_type(
            "int", "mcc_diversity_count", "most_common_mcc", "days_since_last_txn"
        ),
        **_columns_of_type(
            "string", "salary_credit_flag", "high_value_txn_flag", "most_common_channel"
        ),
    },
    LOGINS: {
        **_MONTHLY_BASE_SCHEMA,
        "date_of_login": "date",
        **_columns_of_type(
            "int",
            "days_since_last_login",
            "login_count_30d",
            "login_count_90d",
            "preferred_login_hour",
        ),
        **_columns_of_type("string", "last_app_version", "device_os"),
    },
    TRANSACTIONS: {
        **_columns_of_type("bigint", "txn_id", "customer_id"),
        "month_period": "string",
        "txn_ts": "timestamp_ntz",
        **_columns_of_type(
            "string",
            "txn_amount",
            "product_linked",
            "cr_de",
            "txn_channel",
            "txn_category_derived",
        ),
        **_columns_of_type("string", "salary_flag", "is_recurring_txn", "narration"),
        "loaded_at": "timestamp_ntz",
    },
    CLICKS: {
        **_columns_of_type("bigint", "click_id", "customer_id"),
        "month_period": "string",
        "click_ts": "timestamp_ntz",
        "product_code": "string",
        "funnel_depth": "int",
        "time_on_page_seconds": "double",
        **_columns_of_type(
            "string",
            "cta_clicked_flag",
            "application_started_flag",
            "booking_completed_flag",
        ),
        **_columns_of_type("string", "product_shown_before_flag", "page_path"),
        "loaded_at": "timestamp_ntz",
    },
    CONVERSIONS: {
        "customer_id": "bigint",
        "dataset": "string",
        "conversion_date": "date",
        **_columns_of_type("string", "product_converted", "sale_channel"),
        "loaded_at": "timestamp_ntz",
    },
    METADATA: {
        **_columns_of_type(
            "string",
            "product_code",
            "product_name",
            "product_family",
            "product_category",
        ),
        **_columns_of_type(
            "string",
            "can_recommend_repeatedly",
            "typical_customer_segment",
            "digital_journey_available",
        ),
        **_columns_of_type("string", "related_products", "basic_description"),
    },
    LANDED_FILES: {
        "file_id": "bigint",
        **_columns_of_type("string", "file_kind", "file_name", "csv_text"),
        "loaded_at": "timestamp_ntz",
    },
    REGISTRY: _columns_of_type(
        "string", "dataset", "dataset_role", "source_label", "note"
    ),
}


def _columns_except(table: str, *optional: str) -> list[str]:
    return [name for name in SCHEMAS[table] if name not in optional]


# Columns without which a table is refused. Any other declared column that isn't delivered reads as null.
REQUIRED_COLUMNS = {
    DEMOGRAPHICS: CUSTOMER_MONTH_KEY,
    PROPENSITY: _columns_except(PROPENSITY, "row_no", "dataset"),
    HOLDINGS: _columns_except(HOLDINGS, "row_no", "dataset"),
    LEDGER: CUSTOMER_MONTH_KEY,
    LOGINS: ["customer_id", "date_of_login"],
    TRANSACTIONS: _columns_except(TRANSACTIONS, "txn_ts", "narration", "loaded_at"),
    CLICKS: _columns_except(CLICKS, "click_ts", "page_path", "loaded_at"),
    CONVERSIONS: ["customer_id", "product_converted"],
    METADATA: ["product_code"],
    LANDED_FILES: _columns_except(LANDED_FILES),
    REGISTRY: ["dataset"],
}

# Headers that source systems use for the key columns, in order of preference.
CUSTOMER_HEADERS = ("Customer ID", "CustID", "Customer_ID", "customer_id", "cust_id")
MONTH_HEADERS = ("Month period", "Monthly period")
PRODUCT_HEADERS = (
    "Product converted",
    "Product_converted",
    "product_converted",
    "product_code",
    "Product",
)

# Headers that differ from the declared name by more than case and punctuation.
ALIASES = {
    "customer_id": CUSTOMER_HEADERS,
    "month_period": MONTH_HEADERS,
    "product_converted": (*PRODUCT_HEADERS, "converted_product"),
    "snap_year": ("Year",),
    "snap_month": ("Month",),
    "conversion_date": ("Date",),
    "state_name": ("State",),
    "total_txn_count": ("Count",),
    "p99_value": ("99% value",),
    "txn_id": ("UID",),
    "txn_channel": ("Channel",),
    "click_id": ("ClickID",),
}


def get_declared_schema(table: str, text_ids: bool = False) -> dict[str, str]:
    """A table's columns and types, with the identifiers as numbers or as text."""
    return {
        name: "string" if text_ids and name in ID_COLUMNS else kind
        for name, kind in SCHEMAS[table].items()
    }


def to_ddl(columns: dict[str, str]) -> str:
    """A declared schema in the form that readers accept."""
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())
