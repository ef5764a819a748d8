"""Transaction features per customer, month and product."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_MONTH_KEY, CUSTOMER_MONTH_PRODUCT_KEY, PRODUCTS
from offerloom.functions.arithmetic import true_or_null
from offerloom.functions.cleaning import (
    decimal_number,
    is_in_ignore_case,
    is_truthy,
    strip,
)
from offerloom.functions.sql import with_columns, named, in_list
from offerloom.operators.customers import drop_null_keys
from offerloom.operators.distinct import DistinctCounter
from offerloom.operators.reshape import aggregate_packed

# The predicate for each transaction type that is counted.
TRANSACTION_TYPE_CONDITIONS = {
    "credit": is_in_ignore_case("cr_de", "CR"),
    "debit": is_in_ignore_case("cr_de", "DE"),
    "salary": is_truthy("salary_flag"),
    "recurring": is_truthy("is_recurring_txn"),
    "mobile_app": is_in_ignore_case("txn_channel", "MOBILE_APP"),
}
# Maps each distinct-count feature to its source column.
DISTINCT_COUNT_COLUMNS = {
    "product_unique_channels": "txn_channel",
    "product_unique_txn_categories": "txn_category_derived",
}

# Aggregates whose partial results can be merged by summing.
_ADDITIVE_AGGREGATES = {
    "product_txn_count": "count(txn_id)",
    "product_txn_amount_sum": "sum(amount)",
    **{
        f"product_{txn_type}_txn_count": f"count(is_{txn_type})"
        for txn_type in TRANSACTION_TYPE_CONDITIONS
    },
}

# A payment is late if it arrived after the last day of the month that it belongs to.
IS_LATE = "date(loaded_at) > last_day(try_cast(month_period AS DATE))"


def extract_product_payments(transactions: DataFrame) -> DataFrame:
    """Return payments that have a customer, a month and a scored product, adding ``amount`` and type flags."""
    payments = with_columns(
        drop_null_keys(transactions),
        {
            f"is_{txn_type}": true_or_null(condition)
            for txn_type, condition in TRANSACTION_TYPE_CONDITIONS.items()
        },
        product_code=strip("product_linked"),
        amount=f"coalesce({decimal_number('txn_amount')}, 0D)",
    )
    return payments.filter(in_list("product_code", PRODUCTS))


def _transaction_agg_exprs(
    variety: Callable[[str, str], str], only: str = ""
) -> dict[str, str]:
    return {
        "product_txn_count": f"count(txn_id) {only}",
        "product_txn_amount_sum": f"sum(amount) {only}",
        "product_txn_amount_avg": f"sum(amount) {only} / count(*) {only}",
        **{
            f"product_{txn_type}_txn_count": f"count(is_{txn_type}) {only}"
            for txn_type in TRANSACTION_TYPE_CONDITIONS
        },
        **{
            name: variety(column, only)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        },
    }


def build_transaction_features(transactions: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and distinct counts per customer, month and product. Invalid amounts count as 0."""
    counter = DistinctCounter(transactions, list(DISTINCT_COUNT_COLUMNS.values()))
    payments = counter.prepare(extract_product_payments(transactions))
    return payments.groupBy(*CUSTOMER_MONTH_PRODUCT_KEY).agg(
        *named(_transaction_agg_exprs(counter.count))
    )


def build_packed_transaction_features(
    transactions: DataFrame, names: Collection[str] | None = None
) -> DataFrame:
    """Like ``build_transaction_features``, but with one row per customer and month, optionally limited to ``names``."""
    counter = DistinctCounter(
        transactions,
        [
            DISTINCT_COUNT_COLUMNS[name]
            for name in names or DISTINCT_COUNT_COLUMNS
            if name in DISTINCT_COUNT_COLUMNS
        ],
    )
    payments = counter.prepare(extract_product_payments(transactions))
    return aggregate_packed(
        payments,
        CUSTOMER_MONTH_KEY,
        partial(_transaction_agg_exprs, counter.count),
        names,
    )


def aggregate_payment_totals(
    transactions: DataFrame, by: Mapping[str, str] | None = None, **extra_aggs: str
) -> DataFrame:
    """Aggregate counts and sums per key and channel/category pair (``codes``) for incremental feature updates.

    Row size is constant regardless of how many payments or distinct codes a key has. ``by`` adds named grouping
    expressions and ``extra_aggs`` adds aggregates. Also supports streaming DataFrames.
    """
    group_exprs = {
        "codes": f"struct({', '.join(DISTINCT_COUNT_COLUMNS.values())})",
        **(by or {}),
    }
    payments = with_columns(extract_product_payments(transactions), group_exprs)
    return payments.groupBy(*CUSTOMER_MONTH_PRODUCT_KEY, *group_exprs).agg(
        *named(_ADDITIVE_AGGREGATES, payment_count="count(*)", **extra_aggs)
    )


def build_features_from_totals(totals: DataFrame, **extra_aggs: str) -> DataFrame:
    """Roll up ``aggregate_payment_totals`` output into transaction features. Requires all totals for each key."""
    agg_exprs = _transaction_agg_exprs(
        lambda column, _: f"count(DISTINCT codes.{column})"
    ) | {name: f"sum({name})" for name in _ADDITIVE_AGGREGATES}
    agg_exprs["product_txn_amount_avg"] = (
        "sum(product_txn_amount_sum) / sum(payment_count)"
    )
    return totals.groupBy(*CUSTOMER_MONTH_PRODUCT_KEY).agg(
        *named(agg_exprs, **extra_aggs)
    )
