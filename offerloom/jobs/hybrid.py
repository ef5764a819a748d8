"""Hybrid recommender: rank offers by a blend of six signals from the saved features, and validate on a holdout.

Extends the baseline signals with segment affinity and product co-occurrence. Holdout evaluation needs no conversion
labels, so a run can be evaluated before its offers are sent.
"""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY
from offerloom.jobs import features
from offerloom.operators import checks, holdout, offer_reports, scores
from offerloom.operators.reshape import to_product_matrix
from offerloom.operators.spine import with_catalog
from offerloom.presets import SIGNALS
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

SCORES = "hybrid_scores"
OFFERS = "hybrid_offers"
HOLDOUT_METRICS = "holdout_metrics"
OFFER_COLUMNS = (
    *CUSTOMER_MONTH_KEY,
    "recommendation_rank",
    "product_code",
    "product_name",
    "hybrid_score",
    *SIGNALS,
    "recommendation_reason",
)
MATRICES = {
    "hybrid_matrix": "hybrid_score",
    "propensity_matrix": "propensity_score",
    "cooccurrence_matrix": "cooccurrence_score_norm",
    "segment_affinity_matrix": "segment_affinity_score_norm",
}


def run(
    feature_folder: TableFolder,
    out: TableFolder,
    settings: Settings = DEFAULTS,
    include_reports: bool = True,
) -> DataFrame:
    """Score the saved features, save the scores, holdout metrics and offers, and return the offers.

    ``include_reports`` adds holdout ranks, matrices, co-occurrence and segment rates, reason summary and sanity checks.
    """
    scoring = scores.hybrid_scoring(features.load_customer_months(feature_folder))
    catalog = features.load_saved_catalog(feature_folder)
    with out.saving() as save:
        if catalog is not None:
            save(features.CATALOG_TABLE, lambda: materialize(catalog))
        if include_reports:
            save("product_cooccurrence", scoring.product_pairs)
            save("segment_product_rates", scoring.segment_rates)
        scored = out.write(SCORES, scoring.scores)
        ranked = with_catalog(scores.hybrid_offers(scored, settings.top_n), catalog)
        offers_future = save(OFFERS, ranked.select(*OFFER_COLUMNS))

        packed_scores = scores.pack_scores(
            scored, [*holdout.HOLDOUT_COLUMNS, "hybrid_score"]
        )
        if not include_reports:
            save(
                HOLDOUT_METRICS,
                holdout.holdout_metrics(holdout.holdout_ranks(packed_scores)),
            )
        else:
            packed_scores = materialize(packed_scores)
            for name, column in MATRICES.items():
                save(name, to_product_matrix(packed_scores, CUSTOMER_MONTH_KEY, column))
            save(
                "reason_summary",
                lambda: offer_reports.reason_summary(offers_future.result()),
            )
            metrics = holdout.holdout_metrics(
                out.write("holdout_ranks", holdout.holdout_ranks(packed_scores))
            )
            save(HOLDOUT_METRICS, metrics)
            save(
                "hybrid_checks",
                checks.hybrid_checks(scored, offers_future.result(), metrics),
            )
    return offers_future.result()


def hybrid_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's top unheld products per month by hybrid score, with the six signals and the reasons."""
    out = TableFolder.at(spark, output_dir, "hybrid")
    features.run(Inputs(spark, data_dir), out.subfolder("features"))
    return run(out.subfolder("features"), out.subfolder("hybrid"), settings)
