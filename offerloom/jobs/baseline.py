"""Baseline recommender: build feature tables, rule-based scores and each customer's top offers from raw inputs.

The score blends the supplied propensity with the customer's own behaviour and profile. It does not use other
customers' holdings, which makes it the benchmark for the other recommenders.
"""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY
from offerloom.jobs import features
from offerloom.operators import checks, scores
from offerloom.operators.reshape import to_product_matrix
from offerloom.operators.spine import with_catalog
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

SCORES = "baseline_scores"
OFFERS = "baseline_offers"
OFFER_COLUMNS = (
    *CUSTOMER_MONTH_KEY,
    "recommendation_rank",
    "product_code",
    "product_name",
    "recommendation_score",
    "propensity_score",
    "digital_intent_score",
    "transaction_interest_score",
    "profile_fit_score",
    "recommendation_reason",
)
MATRICES = {
    "propensity_matrix": "propensity_score",
    "holdings_matrix": "has_product",
    "score_matrix": "recommendation_score",
}


def run(
    feature_folder: TableFolder,
    out: TableFolder,
    settings: Settings = DEFAULTS,
    write_reports: bool = True,
) -> DataFrame:
    """Score the features in ``feature_folder``, write the scores and offers, and return the offers.

    If ``write_reports`` is true, also write the matrices and sanity checks.
    """
    catalog = features.load_saved_catalog(feature_folder)
    scores_df = out.write(
        SCORES, scores.baseline_scores(features.load_customer_months(feature_folder))
    )
    with out.saving() as save:
        ranked_df = with_catalog(
            scores.baseline_offers(scores_df, settings.top_n), catalog
        )
        offers_future = save(OFFERS, ranked_df.select(*OFFER_COLUMNS))
        if write_reports:
            packed_scores_df = materialize(
                scores.pack_scores(scores_df, MATRICES.values())
            )
            for name, column in MATRICES.items():
                save(
                    name,
                    to_product_matrix(packed_scores_df, CUSTOMER_MONTH_KEY, column),
                )
            save(
                "baseline_checks",
                checks.baseline_checks(scores_df, offers_future.result()),
            )
    return offers_future.result()


def run_from_inputs(
    inputs: Inputs, out: TableFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the feature stage and then ``run``, writing both to the same folder."""
    features.run(inputs, out)
    return run(out, out, settings)


def baseline_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's top products not yet held, per month, ranked by rule-based score and with reasons."""
    return run_from_inputs(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "baseline"), settings
    )
