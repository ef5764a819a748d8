"""Monthly customer features from demographics, ledger totals and app usage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_MONTH_KEY
from offerloom.functions.cleaning import finite_or_null, is_month, to_month_period
from offerloom.functions.sql import with_columns, select_columns
from offerloom.operators.codes import CategoryEncoder, code_column
from offerloom.operators.reshape import get_first_per_key, left_join_all

PROFILE_COLUMNS = (
    "age",
    "risk_profile_score",
    "monthly_income_proxy",
    "days_since_last_login",
    "campaign_exposure_count_90d",
    "products_ignored_count_90d",
    "total_active_products",
    "gender",
    "occupation",
    "tier_map",
    "persona",
    "lifestage",
    "income_band",
    "preferred_channel",
)
LEDGER_COLUMNS = (
    "average_ticket_size",
    "total_txn_count",
    "total_credit_amount",
    "total_debit_amount",
    "upi_txn_count",
    "avg_monthly_balance_proxy",
    "mcc_diversity_count",
    "days_since_last_txn",
    "salary_credit_flag",
    "high_value_txn_flag",
    "most_common_channel",
)
LOGIN_COLUMNS = (
    "login_count_30d",
    "login_count_90d",
    "preferred_login_hour",
    "last_app_version",
    "device_os",
)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id`` or a null or invalid ``month_period``."""
    return df.filter(f"customer_id IS NOT NULL AND {is_month('month_period')}")


def deduplicate_customer_months(df: DataFrame) -> DataFrame:
    """Deduplicate by customer and month, keeping the first delivered row intact."""
    return get_first_per_key(drop_null_keys(df), CUSTOMER_MONTH_KEY)


def _select_clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    return select_columns(
        df,
        *CUSTOMER_MONTH_KEY,
        **{
            name: finite_or_null(name) if dtypes[name] == "double" else name
            for name in columns
        },
    )


def customer_features(
    demographics: DataFrame,
    ledger: DataFrame | None = None,
    logins: DataFrame | None = None,
    codes: CategoryEncoder | None = None,
) -> DataFrame:
    """Return one row per customer-month in ``demographics``, with optional ledger totals, logins and category codes."""
    profiles = deduplicate_customer_months(demographics)
    columns = list(PROFILE_COLUMNS)
    if codes is not None:
        profiles = codes.encode(profiles)
        columns += map(code_column, codes.columns)
    feature_dfs = []
    if ledger is not None:
        feature_dfs.append(
            _select_clean_columns(deduplicate_customer_months(ledger), LEDGER_COLUMNS)
        )
    if logins is not None:
        logins_with_month = with_columns(
            logins, month_period=to_month_period("date_of_login")
        )
        feature_dfs.append(
            _select_clean_columns(
                deduplicate_customer_months(logins_with_month), LOGIN_COLUMNS
            )
        )
    return left_join_all(
        _select_clean_columns(profiles, columns), feature_dfs, CUSTOMER_MONTH_KEY
    )
