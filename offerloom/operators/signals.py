"""Behavioural signals from min-max scaled measures, and the rule-based profile fit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offerloom.functions.arithmetic import min_max_scale, total, weighted_sum
from offerloom.functions.sql import with_columns, literal, named
from offerloom.operators.reshape import pack_by_product, unpack
from offerloom.presets import (
    CUSTOMER_ACTIVITY_WEIGHTS,
    DIGITAL_INTENT_WEIGHTS,
    FIT_BASE_POINTS,
    FIT_PRESETS,
    FIT_RULES,
    TRANSACTION_INTEREST_WEIGHTS,
)

# A signal is a weighted sum of min-max scaled measures.
Signals = Mapping[str, Mapping[str, float]]

PRODUCT_SIGNALS = {
    "digital_intent_score": DIGITAL_INTENT_WEIGHTS,
    "transaction_interest_score": TRANSACTION_INTEREST_WEIGHTS,
}
BASELINE_SIGNALS = {
    **PRODUCT_SIGNALS,
    "customer_activity_score": CUSTOMER_ACTIVITY_WEIGHTS,
}


def get_signal_measures(signals: Signals) -> list[str]:
    return [measure for weights in signals.values() for measure in weights]


def build_normalised_signals(*score_columns: str) -> Signals:
    """Define a ``<score>_norm`` signal for each score that only applies min-max scaling."""
    return {f"{score}_norm": {score: 1.0} for score in score_columns}


def compute_monthly_signals(months_df: DataFrame, signals: Signals) -> DataFrame:
    """Unpack customer-months and add signals scaled within each month, across all products.

    ``months_df`` is read twice and should be materialized.
    """
    # Broadcast one row per calendar month; a window would put each whole month in one task.
    bounds_df = broadcast(
        months_df.groupBy("month_period").agg(
            *named(_min_max_exprs(months_df, signals))
        )
    )
    return _with_signals(months_df.join(bounds_df, "month_period"), signals)


def compute_global_signals(months_df: DataFrame, signals: Signals) -> DataFrame:
    """Like ``compute_monthly_signals``, but scaled across all months."""
    bounds = months_df.agg(*named(_min_max_exprs(months_df, signals))).first().asDict()
    return _with_signals(
        with_columns(
            months_df,
            {name: f"double({literal(bound)})" for name, bound in bounds.items()},
        ),
        signals,
    )


def _min_max_exprs(months_df: DataFrame, signals: Signals) -> dict[str, str]:
    is_packed = {name: dtype.startswith("array") for name, dtype in months_df.dtypes}
    return {
        f"{measure}_{agg}": (
            f"{agg}(array_{agg}({measure}))"
            if is_packed[measure]
            else f"{agg}({measure})"
        )
        for measure in get_signal_measures(signals)
        for agg in ("min", "max")
    }


def _with_signals(df: DataFrame, signals: Signals) -> DataFrame:
    def signal_expr(weights: Mapping[str, float]) -> str:
        return weighted_sum(
            {
                min_max_scale(name, f"{name}_min", f"{name}_max"): weight
                for name, weight in weights.items()
            }
        )

    return with_columns(
        unpack(df), {name: signal_expr(weights) for name, weights in signals.items()}
    )


def profile_fit_expr(preset: str) -> str:
    """Build a packed expression that scores each product's fit to the customer's profile, from 0.3 to 1."""
    preset_index = FIT_PRESETS.index(preset)

    def points_expr(product_code: str) -> str:
        return total(
            f"if({condition}, {points[preset_index]}, 0)"
            for condition, *points in FIT_RULES[product_code]
        )

    return f"transform({pack_by_product(points_expr)}, points -> least({FIT_BASE_POINTS} + points, 100) / 100D)"
