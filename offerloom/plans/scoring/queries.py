"""Queries for the signals and scores of the rule-based recommenders."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY, CUSTOMER_MONTH_PRODUCT_KEY
from offerloom.functions.sql import select_columns
from offerloom.operators import cooccurrence, holdout, scores, segments, signals
from offerloom.operators.cooccurrence import HoldingPatterns
from offerloom.operators.customers import customer_features, drop_null_keys
from offerloom.operators.propensity import pack_propensity
from offerloom.operators.reshape import to_product_matrix, union_with_label, unpack
from offerloom.operators.spine import join_customer_months
from offerloom.plans import monthly
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import (
    CLICKS,
    DEMOGRAPHICS,
    HOLDINGS,
    LEDGER,
    LOGINS,
    PROPENSITY,
    TRANSACTIONS,
)
from offerloom.sources.table_folder import TableFolder

# Maps each exported matrix to its source column in the hybrid scores.
MATRICES = {
    "hybrid": "hybrid_score",
    "propensity": "propensity_score",
    "cooccurrence": "cooccurrence_score_norm",
    "segment_affinity": "segment_affinity_score_norm",
    "holdings": "has_product",
}


def _build_monthly_propensity(inputs: Inputs, *feature_dfs: DataFrame) -> DataFrame:
    return join_customer_months(pack_propensity(inputs.table(PROPENSITY)), *feature_dfs)


def baseline_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digital intent, transaction interest and customer activity, normalised across all months."""
    inputs = Inputs(spark, data_dir).open(
        PROPENSITY, TRANSACTIONS, CLICKS, DEMOGRAPHICS, LEDGER, LOGINS
    )
    monthly_df = _build_monthly_propensity(
        inputs,
        *monthly.build_activity_features(inputs),
        monthly.build_profile_features(inputs)
    )
    measures_df = materialize(
        monthly_df.select(
            *CUSTOMER_MONTH_KEY, *signals.get_signal_measures(signals.BASELINE_SIGNALS)
        )
    )
    signals_df = signals.compute_global_signals(measures_df, signals.BASELINE_SIGNALS)
    return select_columns(
        signals_df, *CUSTOMER_MONTH_PRODUCT_KEY, *signals.BASELINE_SIGNALS
    )


def monthly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digital intent and transaction interest, normalised within each month."""
    inputs = Inputs(spark, data_dir).open(PROPENSITY, TRANSACTIONS, CLICKS)
    monthly_df = _build_monthly_propensity(
        inputs, *monthly.build_activity_features(inputs)
    )
    measures_df = materialize(
        monthly_df.select(
            *CUSTOMER_MONTH_KEY, *signals.get_signal_measures(signals.PRODUCT_SIGNALS)
        )
    )
    signals_df = signals.compute_monthly_signals(measures_df, signals.PRODUCT_SIGNALS)
    return select_columns(
        signals_df, *CUSTOMER_MONTH_PRODUCT_KEY, *signals.PRODUCT_SIGNALS
    )


def profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's fit to each customer's profile under the baseline and hybrid business rule presets."""
    inputs = Inputs(spark, data_dir).open(PROPENSITY, DEMOGRAPHICS, LEDGER)
    monthly_df = _build_monthly_propensity(
        inputs, customer_features(inputs.table(DEMOGRAPHICS), inputs.table(LEDGER))
    )
    fit_exprs = {
        "baseline_fit": signals.profile_fit_expr("baseline"),
        "hybrid_fit": signals.profile_fit_expr("hybrid"),
    }
    return select_columns(
        unpack(select_columns(monthly_df, *CUSTOMER_MONTH_KEY, **fit_exprs)),
        *CUSTOMER_MONTH_PRODUCT_KEY,
        *fit_exprs
    )


def _build_monthly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir).open(PROPENSITY, HOLDINGS, DEMOGRAPHICS)
    encoded_df = customer_features(
        inputs.table(DEMOGRAPHICS), codes=monthly.build_segment_codes(inputs)
    )
    monthly_df = monthly.build_monthly_holdings(
        inputs, segments.with_segment_key(encoded_df)
    )
    return monthly_df.select(*CUSTOMER_MONTH_KEY, "segment_key", "has_product")


def segment_product_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly holding rate per segment (persona, income and lifestage)."""
    return segments.segment_rates(
        segments.segment_counts(_build_monthly_segments(spark, data_dir))
    )


def segment_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's leave-one-out holding rate in the customer's segment, raw and normalised per month."""
    monthly_df = materialize(_build_monthly_segments(spark, data_dir))
    segment_lookup = segments.build_segment_lookup(monthly_df)
    normalised_signals = signals.build_normalised_signals("segment_affinity_score")
    signals_df = signals.compute_monthly_signals(
        segments.with_affinity(
            monthly_df, segment_lookup, segments.base_rates(segment_lookup.table)
        ),
        normalised_signals,
    )
    return select_columns(
        signals_df,
        *CUSTOMER_MONTH_PRODUCT_KEY,
        "segment_key",
        "segment_affinity_score",
        *normalised_signals
    )


def _build_monthly_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.build_monthly_holdings(Inputs(spark, data_dir)).drop(
        "propensity_score", "product_count"
    )


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional holding probability and lift for each product pair."""
    return cooccurrence.product_pairs(_build_monthly_portfolios(spark, data_dir))


def cooccurrence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's co-occurrence with the customer's holdings, raw and normalised per month."""
    monthly_df = materialize(_build_monthly_portfolios(spark, data_dir))
    normalised_signals = signals.build_normalised_signals("cooccurrence_score")
    signals_df = signals.compute_monthly_signals(
        cooccurrence.with_cooccurrence(monthly_df, HoldingPatterns.of(monthly_df)),
        normalised_signals,
    )
    return select_columns(
        signals_df,
        *CUSTOMER_MONTH_PRODUCT_KEY,
        "cooccurrence_score",
        *normalised_signals
    )


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline score and its explanation per customer, month and product. Held products score 0."""
    return scores.baseline_scores(
        monthly.build_scoring_features(Inputs(spark, data_dir))
    )


def hybrid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six signals, the hybrid score and its explanation per customer, month and product."""
    return monthly.hybrid_scores(Inputs(spark, data_dir))


def hybrid_top_n(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top N unheld products per customer and month by hybrid score, with reasons. Writes no output."""
    offers_df = scores.hybrid_offers(hybrid_scores(spark, data_dir), settings.top_n)
    return select_columns(
        offers_df,
        *CUSTOMER_MONTH_KEY,
        "recommendation_rank",
        "product_code",
        "hybrid_score",
        "recommendation_reason"
    )


def propensity_top_n(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top N unheld products per customer and month by propensity score alone."""
    offers_df = scores.select_propensity_offers(
        monthly.build_monthly_holdings(Inputs(spark, data_dir)), settings.top_n
    )
    return select_columns(
        offers_df,
        *CUSTOMER_MONTH_KEY,
        "recommendation_rank",
        "product_code",
        "propensity_score"
    )


def score_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save scores and holdings as customer-by-product matrices and return their union."""
    output_folder = TableFolder.at(spark, output_dir, "score-matrices")
    monthly_df = materialize(
        scores.pack_scores(hybrid_scores(spark, data_dir), MATRICES.values())
    )
    saved_tables = output_folder.write_all(
        {
            name: to_product_matrix(monthly_df, CUSTOMER_MONTH_KEY, column)
            for name, column in MATRICES.items()
        }
    )
    return union_with_label(saved_tables, "matrix_name")


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout target product for each customer-month with at least two held products."""
    targets_df = holdout.with_holdout_target(
        monthly.build_monthly_holdings(Inputs(spark, data_dir))
    )
    return targets_df.select(*CUSTOMER_MONTH_KEY, "target_product")


def holdout_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of the holdout target product under each of the five scoring models."""
    return holdout.holdout_ranks(
        scores.pack_scores(hybrid_scores(spark, data_dir), holdout.HOLDOUT_COLUMNS)
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five models by hit rate and reciprocal rank on the holdout targets."""
    return holdout.holdout_metrics(holdout_ranks(spark, data_dir))
