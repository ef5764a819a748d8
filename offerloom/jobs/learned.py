"""Learned recommender: fit the hybrid signal weights to next month's conversions, then rescore and evaluate.

Logistic regression replaces the manually weighted blend. The model is fitted on the training customers only, and
compared with the propensity score and the manual blend on the held-out customers.
"""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY, CUSTOMER_MONTH_PRODUCT_KEY
from offerloom.functions.sql import literal
from offerloom.jobs import features, hybrid
from offerloom.operators import checks, classification, learning, model_comparison
from offerloom.operators.conversions import conversion_summary
from offerloom.operators.ranking import select_top_offers
from offerloom.operators.reshape import union_all
from offerloom.operators.spine import with_catalog
from offerloom.plans import monthly
from offerloom.presets import SIGNALS
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS, METADATA
from offerloom.sources.table_folder import SaveFn, TableFolder

WEIGHTS = "learned_weights"
SCORES = "learned_scores"
OFFER_TABLES = dict(
    zip(("weighted_offers", "probability_offers"), model_comparison.LEARNED_MODELS)
)
CONVERSION_COLUMNS = ("customer_id", "conversion_date", "product_converted")


def run(
    hybrid_folder: TableFolder,
    inputs: Inputs,
    out: TableFolder,
    settings: Settings = DEFAULTS,
    include_reports: bool = True,
) -> DataFrame:
    """Rescore the saved hybrid signals, save the weights, scores and both offer tables, and return all offers.

    ``include_reports`` adds the labelled rows, coefficients, test set metrics and sanity checks.
    """
    signals = hybrid_folder.read(
        hybrid.SCORES,
        [*CUSTOMER_MONTH_PRODUCT_KEY, "has_product", *SIGNALS, "hybrid_score"],
    )
    conversions = inputs.table(CONVERSIONS, CONVERSION_COLUMNS)
    catalog = features.load_saved_catalog(hybrid_folder)
    labelled = monthly.build_training_table(signals, conversions, settings)
    model = learning.ConversionModel.fit(labelled)
    scored = model.score(labelled)
    with out.saving() as save:
        save(WEIGHTS, model.weight_table(out.spark))
        if include_reports:
            _save_test_results(save, scored, settings.top_n)
            save("labelled_rows", labelled)
            save("split_summary", lambda: learning.split_summary(labelled))
            save("coefficients", lambda: model.coefficient_table(out.spark))
            save("conversion_summary", lambda: conversion_summary(conversions))

        explained = model.explain(scored)
        save(SCORES, explained.select(*learning.SCORE_COLUMNS))
        offers = out.write_all(
            {
                name: _build_offers(explained, name, catalog, settings.top_n)
                for name in OFFER_TABLES
            }
        )
        if include_reports:
            save(
                "learned_checks",
                checks.learned_checks(scored, offers["weighted_offers"], conversions),
            )
    return union_all(offers.values())


def _save_test_results(save: SaveFn, scored: DataFrame, top_n: int) -> None:
    metrics_future = save(
        "test_metrics", lambda: classification.compute_classifier_metrics(scored)
    )
    save(
        "test_confusion",
        lambda: classification.build_confusion_matrix(metrics_future.result()),
    )
    save("hit_rates", lambda: model_comparison.compare_hit_rates(scored, top_n))
    save(
        "score_level_metrics", lambda: model_comparison.compare_ranking_metrics(scored)
    )


def _build_offers(
    explained: DataFrame, table_name: str, catalog: DataFrame | None, top_n: int
) -> DataFrame:
    model_name = OFFER_TABLES[table_name]
    score_column = model_comparison.LEARNED_MODELS[model_name]
    return with_catalog(
        select_top_offers(explained, ["customer_id"], score_column, top_n), catalog
    ).selectExpr(
        f"{literal(model_name)} AS recommendation_model",
        *CUSTOMER_MONTH_KEY,
        "recommendation_rank",
        "product_code",
        "product_name",
        f"{score_column} AS recommendation_score",
        "conversion_probability",
        "recommendation_reason",
    )


def learned_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's top unheld products, ranked by the learned weighted score and by conversion probability."""
    inputs = Inputs(spark, data_dir).open(*monthly.HYBRID_INPUTS, CONVERSIONS, METADATA)
    out = TableFolder.at(spark, output_dir, "learned")
    with out.subfolder("hybrid").saving() as save:
        save(features.CATALOG_TABLE, inputs.table(METADATA))
        save(hybrid.SCORES, monthly.score_feature_month(inputs, settings))
    return run(out.subfolder("hybrid"), inputs, out.subfolder("learned"), settings)
