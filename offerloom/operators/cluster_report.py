"""Business-facing cluster summaries: names, differentiating features and most common offers."""

from pyspark.sql import DataFrame

from offerloom.catalog import RATE_COLUMNS
from offerloom.functions.arithmetic import round_to_nine_decimals
from offerloom.functions.display import (
    NOT_AVAILABLE,
    percentage,
    shorten_feature_name,
    whole_number,
)
from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    select_columns,
)
from offerloom.operators.ranking import CATALOG_ORDER
from offerloom.operators.reshape import get_first_per_key
from offerloom.presets import CLUSTER_NAMES

MAX_DIFFERENTIATORS = 5


def with_cluster_name(profiles: DataFrame) -> DataFrame:
    """Add ``cluster_name`` to wide-format profiles."""
    metric_exprs = {
        "income": "avg_monthly_income_proxy",
        "age": "avg_age",
        "days_since_login": "coalesce(avg_digital_days_since_last_login, avg_days_since_last_login)",
        **{f"{code.lower()}_rate": column for code, column in RATE_COLUMNS.items()},
    }
    name_expr = case_when(
        (condition, literal(name)) for name, condition in CLUSTER_NAMES.items()
    )
    with_metrics = with_columns(
        profiles,
        {alias: round_to_nine_decimals(expr) for alias, expr in metric_exprs.items()},
    )
    return with_columns(with_metrics, cluster_name=name_expr).drop(*metric_exprs)


def describe_differentiators(
    defining_features: DataFrame, cluster_col: str
) -> DataFrame:
    """Format each cluster's top defining features as text, e.g. 'Risk score: 780 vs overall 655 (higher ...)'."""

    def format_value(column: str) -> str:
        return f"if(feature_type = 'numeric', {whole_number(column)}, {percentage(column)})"

    format_args = (
        shorten_feature_name("feature"),
        format_value("cluster_value"),
        format_value("overall_value"),
        "direction",
    )
    description_expr = (
        f"format_string('%s: %s vs overall %s (%s)', {', '.join(format_args)})"
    )
    return select_columns(
        defining_features.filter(f"feature_rank <= {MAX_DIFFERENTIATORS}"),
        cluster_col,
        "feature_rank",
        differentiator=description_expr,
    )


def _get_most_common_offers(first_offers: DataFrame, cluster_col: str) -> DataFrame:
    """Return each cluster's most common first offer, breaking ties by catalog order."""
    offered = first_offers.filter("offer_count > 0")
    top_offers = get_first_per_key(
        offered, [cluster_col], order=f"offer_count DESC, {CATALOG_ORDER}"
    )
    return select_columns(
        top_offers, cluster_col, top_offer="product_code", top_offer_share="offer_share"
    )


def cluster_summary(
    profiles: DataFrame,
    defining_features: DataFrame,
    first_offers: DataFrame | None,
    cluster_col: str,
) -> DataFrame:
    """Return one row per cluster with its name, size, demographics, product mix, top offer and differentiators."""
    sorted_lines_expr = (
        "array_sort(collect_list(struct(feature_rank, differentiator))).differentiator"
    )
    differentiators = (
        describe_differentiators(defining_features, cluster_col)
        .groupBy(cluster_col)
        .agg(*named(lines=f"array_join({sorted_lines_expr}, ' | ')"))
    )
    summary = with_cluster_name(profiles).join(differentiators, cluster_col, "left")
    if first_offers is None:
        summary = with_columns(
            summary, top_offer="string(NULL)", top_offer_share="double(NULL)"
        )
    else:
        summary = summary.join(
            _get_most_common_offers(first_offers, cluster_col), cluster_col, "left"
        )
    return select_columns(
        with_columns(
            summary,
            age_range=f"{whole_number('min_age')} || '-' || {whole_number('max_age')}",
        ),
        cluster_col,
        "cluster_name",
        "customer_count",
        "customer_share",
        "avg_age",
        "age_range",
        "avg_monthly_income_proxy",
        "top_income_band",
        "top_persona",
        "top_lifestage",
        *RATE_COLUMNS.values(),
        top_offer=f"coalesce(top_offer, '{NOT_AVAILABLE}')",
        top_offer_share="top_offer_share",
        top_differentiators="coalesce(lines, '')",
    )
