"""Compare the learned scores against the baseline scores on held-out test customers."""

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.operators.classification import compute_ranking_metrics
from offerloom.operators.hit_rates import first_and_last_cutoff, hit_rates_per_model
from offerloom.operators.ranking import select_top_offers_per_model

# Map each model name to the score column it ranks by.
LEARNED_MODELS = {
    "ML Weighted Hybrid": "weighted_score",
    "ML Conversion Probability": "probability_score",
}
COMPARED_MODELS = {
    "Propensity Only": "propensity_score",
    "Previous Heuristic Hybrid": "hybrid_score",
    **LEARNED_MODELS,
}


def _filter_test_candidates(scored: DataFrame) -> DataFrame:
    return scored.filter("split_name = 'test' AND has_product = 0")


def compare_hit_rates(scored: DataFrame, top_n: int) -> DataFrame:
    """Compute each model's hit rates on test-set conversions to products the customer did not already hold."""
    candidates = _filter_test_candidates(scored)
    offers = select_top_offers_per_model(
        candidates, ["customer_id"], COMPARED_MODELS, top_n
    )
    targets = candidates.filter("converted = 1").select(CUSTOMER_PRODUCT_KEY)
    return first_and_last_cutoff(
        hit_rates_per_model(targets, offers, list(COMPARED_MODELS), top_n), top_n
    )


def compare_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision over all products that test customers do not already hold."""
    return compute_ranking_metrics(
        _filter_test_candidates(scored), list(COMPARED_MODELS.values())
    )
