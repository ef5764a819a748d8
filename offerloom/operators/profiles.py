"""Cluster profiling. Any non-null column can be used as the cluster label, not just k-means output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from offerloom.catalog import FLAG_COLUMNS, RATE_COLUMNS
from offerloom.functions.arithmetic import to_fixed_point
from offerloom.functions.cleaning import fill_missing_category
from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    in_list,
    select_columns,
    quoted,
    map_value,
)
from offerloom.operators.feature_groups import numeric_columns, text_columns
from offerloom.operators.ordering import window_clause
from offerloom.operators.quantiles import describe
from offerloom.operators.reshape import melt, pack_by_product, union_all, unpack
from offerloom.operators.spine import with_standard_name
from offerloom.runtime import row_count
from offerloom.sources.schemas import CATEGORY_COLUMNS

MACRO_CLUSTER_SOURCE = "macro_cluster_persona"

# Categorical columns whose mode is reported in a profile.
PROFILED_CATEGORIES = (
    "persona",
    "lifestage",
    "income_band",
    "tier_map",
    "occupation",
    "occ_desc",
    "preferred_channel",
    "gender",
    "city",
    "constitution_flag",
)
TOP_DEFINING_FEATURES = 10

# Maps each wide-profile column prefix to its statistic column.
STATISTICS = {
    "avg": "mean_value",
    "min": "min_value",
    "p25": "p25",
    "median": "p50",
    "p75": "p75",
    "max": "max_value",
}
RANGE_COLUMNS = (
    "age",
    "monthly_income_proxy",
    "risk_profile_score",
    "days_since_last_login",
)
SUMMARY_NUMERIC_STATISTICS = {
    **dict.fromkeys(RANGE_COLUMNS, ("avg", "min", "median", "max")),
    "digital_days_since_last_login": ("avg",),
}
SUMMARY_CATEGORIES = (
    "persona",
    "lifestage",
    "income_band",
    "tier_map",
    "occupation",
    "preferred_channel",
    "gender",
)


def with_macro_cluster(snapshot: DataFrame) -> DataFrame:
    """Add the bank's own high-level customer segment as ``macro_cluster``."""
    source_expr = (
        MACRO_CLUSTER_SOURCE if MACRO_CLUSTER_SOURCE in snapshot.columns else "NULL"
    )
    return with_columns(snapshot, macro_cluster=fill_missing_category(source_expr))


def get_profiled_categories(customers: DataFrame) -> list[str]:
    """Return the standard categorical columns to profile, followed by any custom ones."""
    custom_cols = [
        name for name in text_columns(customers) if name not in CATEGORY_COLUMNS
    ]
    return [
        name for name in PROFILED_CATEGORIES if name in customers.columns
    ] + custom_cols


def compute_cluster_statistics(customers: DataFrame, cluster_col: str) -> DataFrame:
    """Compute statistics on raw values, with one row per cluster and feature and the cluster's ``customer_count``.

    Holdings and numeric features get a mean and five-number summary; categorical features get the mode and its share.
    ``overall_value`` is the same mean or share across all customers, and ``overall_deviation`` is the overall sample
    standard deviation of a non-constant numeric feature. Both are rolled up from the per-cluster aggregates to avoid
    rescanning the customers.
    """
    return union_all(
        [
            _compute_numeric_statistics(customers, cluster_col),
            _compute_categorical_statistics(customers, cluster_col),
        ]
    )


def _compute_numeric_statistics(customers: DataFrame, cluster_col: str) -> DataFrame:
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    product_by_flag = {flag: code for code, flag in FLAG_COLUMNS.items()}
    feature_window = window_clause(["feature"])
    statistics = describe(
        customers,
        [*product_by_flag, *numeric_columns(customers)],
        quartiles,
        [cluster_col],
    )
    total_count = f"sum(value_count) {feature_window}"
    sum_of_squares = (
        f"sum(value_count * (variance + pow(mean_value - overall, 2))) {feature_window}"
    )
    has_variance = f"min(min_value) {feature_window} < max(max_value) {feature_window}"
    return select_columns(
        with_columns(
            statistics,
            overall=f"try_divide(sum(value_count * mean_value) {feature_window}, {total_count})",
        ),
        cluster_col,
        feature=f"coalesce({map_value('feature', product_by_flag)}, feature)",
        feature_type=f"if({in_list('feature', product_by_flag)}, 'product_holding_rate', 'numeric')",
        **{name: name for name in STATISTICS.values()},
        top_value="string(NULL)",
        top_share="double(NULL)",
        customer_count="value_count + missing_count",
        overall_value="overall",
        overall_deviation=f"if({has_variance}, sqrt(try_divide({sum_of_squares}, {total_count} - 1)), NULL)",
    )


def _compute_categorical_statistics(
    customers: DataFrame, cluster_col: str
) -> DataFrame:
    category_values = melt(
        customers,
        [cluster_col],
        {
            name: fill_missing_category(quoted(name))
            for name in get_profiled_categories(customers)
        },
    )
    counts = category_values.groupBy(cluster_col, "feature", "value").count()
    agg_exprs = named(
        feature_type="'categorical'",
        top_value="min(struct(-count, value)).value",
        top_share="max(count) / sum(count)",
        customer_count="sum(count)",
        overall_value=f"min(struct(-count, value, overall)).overall / {max(row_count(customers), 1)}",
    )
    return (
        with_columns(
            counts, overall=f"sum(count) {window_clause(['feature', 'value'])}"
        )
        .groupBy(cluster_col, "feature")
        .agg(*agg_exprs)
    )


def build_wide_profiles(
    customers: DataFrame,
    statistics: DataFrame,
    cluster_col: str,
    numeric_statistics: Mapping[str, Sequence[str]] = SUMMARY_NUMERIC_STATISTICS,
    categorical_cols: Sequence[str] = SUMMARY_CATEGORIES,
) -> DataFrame:
    """Pivot ``compute_cluster_statistics`` output to one row per cluster, with the selected numeric statistics."""

    def statistic_expr(feature: str, column: str, is_holding: bool = False) -> str:
        return f"by_feature[{literal(f'{is_holding:d}{feature}')}].{column}"

    profile_exprs = {
        "customer_count": "customer_count",
        "customer_share": f"customer_count / {max(row_count(customers), 1)}",
    }
    profile_exprs |= {
        column: statistic_expr(code, "mean_value", is_holding=True)
        for code, column in RATE_COLUMNS.items()
    }
    for name, prefixes in numeric_statistics.items():
        profile_exprs |= {
            f"{prefix}_{name}": statistic_expr(name, STATISTICS[prefix])
            for prefix in prefixes
        }
    for name in categorical_cols:
        profile_exprs |= {
            f"top_{name}": statistic_expr(name, "top_value"),
            f"top_{name}_share": statistic_expr(name, "top_share"),
        }
    map_key = "concat(int(feature_type = 'product_holding_rate'), feature)"
    map_entry = f"struct({map_key}, struct({', '.join(STATISTICS.values())}, top_value, top_share))"
    agg_exprs = named(
        customer_count="max(customer_count)",
        by_feature=f"map_from_entries(collect_list({map_entry}))",
    )
    return select_columns(
        statistics.groupBy(cluster_col).agg(*agg_exprs), cluster_col, **profile_exprs
    )


def get_value_ranges(statistics: DataFrame, cluster_col: str) -> DataFrame:
    """Return the minimum, median and maximum age, income, risk score and login recency per cluster."""
    ranges = statistics.filter(in_list("feature", RANGE_COLUMNS))
    return select_columns(
        ranges,
        cluster_col,
        "feature",
        "min_value",
        median_value="p50",
        max_value="max_value",
    )


def holding_rates(customers: DataFrame, cluster_col: str) -> DataFrame:
    """Compute the share of each cluster's customers who hold each product."""
    agg_exprs = named(
        customer_count="count(*)",
        holding_rate=pack_by_product(lambda code: f"avg({FLAG_COLUMNS[code]})"),
    )
    rates = with_standard_name(unpack(customers.groupBy(cluster_col).agg(*agg_exprs)))
    return select_columns(
        rates,
        cluster_col,
        "product_code",
        "product_name",
        "customer_count",
        "holding_rate",
    )


def count_first_offers(
    customers: DataFrame, offers: DataFrame, cluster_col: str
) -> DataFrame:
    """Count top-ranked offers per cluster and product, including zero counts, alongside the holding rate."""
    counts = (
        offers.filter("recommendation_rank = 1")
        .groupBy(cluster_col, "product_code")
        .count()
    )
    return select_columns(
        holding_rates(customers, cluster_col).join(
            counts, [cluster_col, "product_code"], "left"
        ),
        cluster_col,
        "product_code",
        offer_count="coalesce(count, 0)",
        offer_share=f"coalesce(count, 0) / sum(count) {window_clause([cluster_col])}",
        customer_count="customer_count",
        holding_rate="holding_rate",
    )


def defining_features(statistics: DataFrame, cluster_col: str) -> DataFrame:
    """Rank each cluster's features by absolute difference from the overall value, in standard deviations if numeric."""
    is_holding = "feature_type = 'product_holding_rate'"
    is_categorical = "feature_type = 'categorical'"
    label_cases = [
        (is_holding, "feature || ' holding rate'"),
        (is_categorical, "feature || ' = ' || top_value"),
    ]
    comparison = select_columns(
        statistics,
        cluster_col,
        feature=case_when(label_cases, "feature"),
        feature_type=f"if({is_holding}, 'product_holding', feature_type)",
        cluster_value="coalesce(mean_value, top_share)",
        overall_value="overall_value",
        scale="if(feature_type = 'numeric' AND overall_deviation > 0, overall_deviation, 1)",
    )
    comparison = with_columns(comparison, difference="cluster_value - overall_value")
    is_above = f"{to_fixed_point('difference')} > 0"
    direction_expr = f"if({is_categorical}, if({is_above}, 'more common', 'less common'), if({is_above}, 'higher', 'lower'))"
    scored = with_columns(
        comparison,
        ranking_value="abs(difference) / scale",
        direction=f"{direction_expr} || ' than overall'",
    )
    order = f"{to_fixed_point('ranking_value')} DESC NULLS LAST, feature"
    return with_columns(
        scored, feature_rank=f"row_number() {window_clause([cluster_col], order)}"
    ).drop("scale")


def top_defining_features(ranked_features: DataFrame) -> DataFrame:
    """Filter ``defining_features`` output to each cluster's top-ranked features for reporting."""
    return ranked_features.filter(f"feature_rank <= {TOP_DEFINING_FEATURES}")
