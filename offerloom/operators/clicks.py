"""Clickstream features per customer and product."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_MONTH_KEY, CUSTOMER_MONTH_PRODUCT_KEY, PRODUCTS
from offerloom.functions.arithmetic import true_or_null
from offerloom.functions.cleaning import finite_or_null, is_truthy, strip
from offerloom.functions.sql import with_columns, named, in_list
from offerloom.operators.customers import drop_null_keys
from offerloom.operators.reshape import aggregate_packed

ACTIONS = (
    "cta_clicked",
    "application_started",
    "booking_completed",
    "product_shown_before",
)


def extract_product_visits(clicks: DataFrame) -> DataFrame:
    """Return page visits for scored products, with missing ``depth`` and ``seconds`` filled with 0.

    Each ``ACTIONS`` column is true if its flag is set and null otherwise, so it can be aggregated with ``count``.
    """
    visits = with_columns(
        clicks,
        {action: true_or_null(is_truthy(f"{action}_flag")) for action in ACTIONS},
        product_code=strip("product_code"),
        depth="coalesce(funnel_depth, 0)",
        seconds=f"coalesce({finite_or_null('time_on_page_seconds')}, 0D)",
    )
    return visits.filter(in_list("product_code", PRODUCTS))


def _click_agg_exprs(only: str = "") -> dict[str, str]:
    return {
        "click_count": f"count(click_id) {only}",
        "avg_funnel_depth": f"avg(depth) {only}",
        "max_funnel_depth": f"max(depth) {only}",
        "total_time_on_page_seconds": f"sum(seconds) {only}",
        "cta_click_count": f"count(cta_clicked) {only}",
        "application_started_count": f"count(application_started) {only}",
        "booking_completed_count": f"count(booking_completed) {only}",
        "product_shown_before_count": f"count(product_shown_before) {only}",
    }


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks, funnel depth, time on page and funnel actions by customer, month and product."""
    return (
        extract_product_visits(drop_null_keys(clicks))
        .groupBy(*CUSTOMER_MONTH_PRODUCT_KEY)
        .agg(*named(_click_agg_exprs()))
    )


def build_packed_click_features(
    clicks: DataFrame, feature_names: Iterable[str] | None = None
) -> DataFrame:
    """Pack all features of ``build_click_features``, or only ``feature_names``, into one row per customer and month."""
    return aggregate_packed(
        extract_product_visits(drop_null_keys(clicks)),
        CUSTOMER_MONTH_KEY,
        _click_agg_exprs,
        feature_names,
    )
