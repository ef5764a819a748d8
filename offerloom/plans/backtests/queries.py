"""Queries that evaluate offers against subsequent conversions."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.functions.sql import constant_array, named
from offerloom.operators import conversions, scores
from offerloom.operators.reshape import union_with_label
from offerloom.operators.votes import SIMILARITY_MODELS
from offerloom.plans import lookalikes, monthly
from offerloom.runtime import run_concurrently, materialize
from offerloom.settings import DEFAULTS, OUTLIER_METHODS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS, LOGINS

# Values for the parameter sweep, which varies one setting at a time.
SWEPT_SETTINGS = {
    "outlier_method": OUTLIER_METHODS,
    "neighbors": (10, 25),
    "reference_limit": (100, 1_000),
}

_RANKED_OFFER_COLUMNS = (*CUSTOMER_PRODUCT_KEY, "recommendation_rank")


def _build_rule_based_offers(
    inputs: Inputs, settings: Settings
) -> dict[str, DataFrame]:
    """Build the feature month's offers for the three rule-based recommenders in one pass over the raw inputs."""
    monthly_features = materialize(
        monthly.build_scoring_features(inputs).select(*scores.SCORING_COLUMNS)
    )
    baseline, hybrid = run_concurrently(
        inputs.spark,
        [
            partial(scores.baseline_scores, monthly_features),
            partial(scores.hybrid_scoring, monthly_features),
        ],
    )
    offers_by_model = {
        "propensity": scores.select_propensity_offers(monthly_features, settings.top_n),
        "baseline": scores.baseline_offers(baseline, settings.top_n),
        "hybrid": scores.hybrid_offers(hybrid.scores, settings.top_n),
    }
    return {
        model: monthly.filter_feature_month(offers, settings)
        for model, offers in offers_by_model.items()
    }
