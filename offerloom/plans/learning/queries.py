"""Queries for training and evaluating the conversion model."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.operators import classification, learning, model_comparison
from offerloom.operators.learning import ConversionModel
from offerloom.operators.propensity import propensity_long
from offerloom.operators.reshape import unpack
from offerloom.plans import monthly
from offerloom.presets import SIGNALS
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS, HOLDINGS, PROPENSITY
from offerloom.sources.table_folder import TableFolder


def _labels(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    inputs = Inputs(spark, data_dir).open(PROPENSITY, HOLDINGS, CONVERSIONS)
    holdings_df = unpack(
        monthly.filter_feature_month(monthly.build_monthly_holdings(inputs), settings)
    )
    return learning.with_labels(
        holdings_df.select(*CUSTOMER_PRODUCT_KEY, "has_product"),
        inputs.table(CONVERSIONS),
    )


def _build_training_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    inputs = Inputs(spark, data_dir).open(*monthly.HYBRID_INPUTS, CONVERSIONS)
    return monthly.build_training_table_from_inputs(
        inputs, inputs.table(CONVERSIONS), settings
    )


def _fit_and_score(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    labelled_df = _build_training_table(spark, data_dir, settings)
    return ConversionModel.fit(labelled_df).score(labelled_df)


def conversion_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each customer-product pair in the feature month by whether it later converted."""
    return _labels(spark, data_dir, settings).drop("customer_converted")


def customer_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split customers deterministically into train and test sets, stratified by conversion status."""
    inputs = Inputs(spark, data_dir).open(PROPENSITY, CONVERSIONS)
    propensity_df = monthly.filter_feature_month(
        propensity_long(inputs.table(PROPENSITY)), settings
    )
    customers_df = learning.with_labels(
        propensity_df, inputs.table(CONVERSIONS)
    ).select("customer_id", "customer_converted")
    return learning.with_train_test_split(
        materialize(customers_df.distinct()), settings.test_share, settings.seed
    )


def split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sizes and conversion rates of the train and test sets."""
    labels_df = materialize(_labels(spark, data_dir, settings))
    return learning.split_summary(
        learning.with_train_test_split(labels_df, settings.test_share, settings.seed)
    )


def conversion_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a class-balanced logistic regression to predict conversion from the six signals and save its coefficients."""
    model = ConversionModel.fit(_build_training_table(spark, data_dir, settings))
    return TableFolder.at(spark, output_dir, "conversion-model").write(
        "coefficients", model.coefficient_table(spark)
    )


def learned_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model coefficients as interpretable blend weights that sum to one."""
    return ConversionModel.fit(
        _build_training_table(spark, data_dir, settings)
    ).weight_table(spark)


def learned_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predicted probability, weighted score and explanation for each customer and product."""
    labelled_df = _build_training_table(spark, data_dir, settings)
    model = ConversionModel.fit(labelled_df)
    return model.explain(model.score(labelled_df)).select(*learning.SCORE_COLUMNS)


def classifier_test_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute confusion counts, threshold metrics, ranking metrics and log loss on the test set."""
    return classification.compute_classifier_metrics(
        _fit_and_score(spark, data_dir, settings)
    )


def binary_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 2x2 confusion matrix of actual versus predicted conversions on the test set."""
    return classification.build_confusion_matrix(
        classifier_test_metrics(spark, data_dir, settings)
    )


def eligible_hit_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare hit rates of the propensity, hybrid and both learned scores on products test customers do not yet hold."""
    return model_comparison.compare_hit_rates(
        _fit_and_score(spark, data_dir, settings), settings.top_n
    )


def signal_ranking_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact ROC AUC and average precision for each signal and the hybrid score across all customers."""
    inputs = Inputs(spark, data_dir).open(*monthly.HYBRID_INPUTS, CONVERSIONS)
    eligible_df = monthly.score_feature_month(inputs, settings).filter(
        "has_product = 0"
    )
    labelled_df = learning.with_labels(eligible_df, inputs.table(CONVERSIONS))
    return classification.compute_ranking_metrics(
        labelled_df, [*SIGNALS, "hybrid_score"]
    )


def score_level_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare ranking metrics of the propensity, hybrid and both learned scores on the test set."""
    return model_comparison.compare_ranking_metrics(
        _fit_and_score(spark, data_dir, settings)
    )
