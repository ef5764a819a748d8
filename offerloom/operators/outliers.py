"""Outlier detection and capping for numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offerloom.functions.arithmetic import clip
from offerloom.functions.sql import (
    array_expr,
    constant_array,
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
    map_value,
)
from offerloom.operators.feature_groups import get_column_groups, numeric_columns
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.quantiles import describe, melt_numeric_features
from offerloom.settings import DEFAULTS, Settings

IQR_MULTIPLIER = 1.5
# A value counts as an outlier only if it is beyond a cap by more than this tolerance.
CAP_TOLERANCE = 1e-6
# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def cap_exprs(method: str) -> tuple[str, str]:
    """Return a method's lower and upper cap expressions over the columns from ``compute_feature_statistics``."""
    return {
        "iqr": (
            f"(p25 - {IQR_MULTIPLIER}D * (p75 - p25))",
            f"(p75 + {IQR_MULTIPLIER}D * (p75 - p25))",
        ),
        "quantile": ("p_low", "p_high"),
        "none": ("double(NULL)", "double(NULL)"),
    }[method]


def get_quantile_probabilities(settings: Settings) -> dict[str, float]:
    """Return the quantile probabilities needed to compute the caps."""
    return {
        "p25": 0.25,
        "p75": 0.75,
        "p_low": settings.lower_quantile,
        "p_high": settings.upper_quantile,
    }


def compute_feature_statistics(
    customers: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    imputed: bool = True,
) -> DataFrame:
    """Compute exact medians, quartiles and quantile caps, treating nulls as ``fill_value`` if ``imputed`` is set."""
    probabilities = get_quantile_probabilities(settings)
    statistics = describe(
        customers, numeric_columns(customers), probabilities | {"p50": 0.5}, by, imputed
    )
    if imputed:
        # All-null features are imputed with 0.
        fill_exprs = {
            name: f"coalesce({name}, 0D)"
            for name in (*probabilities, "min_value", "max_value")
        }
        statistics = with_columns(
            statistics, fill_exprs, fill_value="coalesce(p50, 0D)"
        )
    return statistics


def _values(customers: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    return melt_numeric_features(customers, numeric_columns(customers), id_cols)


def _join_statistics(
    values: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each value to its feature's statistics."""
    if by:
        return SkewAwareLookup(statistics, [*by, "feature"], "value_count").attach(
            values
        )
    # Ungrouped statistics have only one row per feature, so they are safe to broadcast.
    return values.join(broadcast(statistics), "feature")


def _outlier_count_exprs(value: str, lower_cap: str, upper_cap: str) -> tuple[str, str]:
    tolerance = literal(CAP_TOLERANCE)
    return (
        f"count_if({value} < {lower_cap} - {tolerance})",
        f"count_if({value} > {upper_cap} + {tolerance})",
    )


def impute_and_cap(customers: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return the imputed, IQR-capped and quantile-capped values for each customer and feature."""
    values = _join_statistics(_values(customers, ["customer_id"]), statistics)
    return select_columns(
        with_columns(
            values,
            was_missing="value IS NULL",
            imputed_value="coalesce(value, fill_value)",
        ),
        "customer_id",
        "feature",
        "was_missing",
        "imputed_value",
        iqr_value=clip("imputed_value", *cap_exprs("iqr")),
        quantile_value=clip("imputed_value", *cap_exprs("quantile")),
    )


def summarise_outlier_treatment(
    customers: DataFrame,
    statistics: DataFrame,
    methods: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarise the caps, capped value counts and range before and after capping for each method and feature."""
    count_exprs = {
        method: array_expr(
            _outlier_count_exprs("coalesce(value, fill_value)", *cap_exprs(method))
        )
        for method in methods
    }
    passthrough_exprs = {
        name: f"max({name})"
        for name in ("p25", "p75", "p_low", "p_high", "min_value", "max_value")
    }
    outlier_counts = (
        _join_statistics(_values(customers, by), statistics, by)
        .groupBy(*by, "feature")
        .agg(*named(passthrough_exprs | count_exprs))
    )
    method_rows = inline_rows(
        {
            "outlier_method": literal(method),
            "feature_group": map_value("feature", get_column_groups(customers)),
            "lower_cap": cap_exprs(method)[0],
            "upper_cap": cap_exprs(method)[1],
            "capped_low": f"`{method}`[0]",
            "capped_high": f"`{method}`[1]",
            "min_before": "min_value",
            "max_before": "max_value",
            "min_after": clip("min_value", *cap_exprs(method)),
            "max_after": clip("max_value", *cap_exprs(method)),
        }
        for method in methods
    )
    return outlier_counts.selectExpr(*by, "feature", method_rows)


def _with_outlier_counts(
    values: DataFrame, statistics: DataFrame, method: str
) -> DataFrame:
    """Add caps and outlier counts to each feature's statistics, dropping all-null features."""
    lower_cap, upper_cap = cap_exprs(method)
    statistics = with_columns(statistics, lower_cap=lower_cap, upper_cap=upper_cap)
    count_below, count_above = _outlier_count_exprs("value", "lower_cap", "upper_cap")
    passthrough_exprs = {
        name: f"max({name})" for name in statistics.columns if name != "feature"
    }
    agg_exprs = named(
        passthrough_exprs,
        low_outliers=count_below,
        high_outliers=count_above,
        total_outliers=f"{count_below} + {count_above}",
    )
    return (
        _join_statistics(values.filter("value IS NOT NULL"), statistics)
        .groupBy("feature")
        .agg(*agg_exprs)
    )


def compute_outlier_diagnostics(
    customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's five-number summary and outlier counts before imputation or capping."""
    statistics = compute_feature_statistics(customers, settings, imputed=False)
    summary_cols = ("value_count", "min_value", "p25", "p50", "p75", "max_value")
    outlier_cols = (
        "lower_cap",
        "upper_cap",
        "low_outliers",
        "high_outliers",
        "total_outliers",
    )
    outlier_counts = _with_outlier_counts(
        _values(customers), statistics, settings.outlier_method
    )
    return select_columns(outlier_counts, "feature", *summary_cols, *outlier_cols)


def estimate_caps(customers: DataFrame) -> DataFrame:
    """Estimate percentiles and IQR caps in one pass with mergeable sketches, then count values beyond the caps exactly."""
    probabilities = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    values = _values(customers)
    percentiles_expr = f"percentile_approx(value, {constant_array(probabilities.values())}, {SKETCH_ACCURACY})"
    approx_exprs = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(probabilities)
    }
    exact_exprs = {
        "value_count": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    statistics = values.groupBy("feature").agg(*named(exact_exprs | approx_exprs))
    return _with_outlier_counts(values, statistics, "iqr").drop(
        "low_outliers", "high_outliers"
    )
