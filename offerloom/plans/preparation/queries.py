"""Queries for preparing customer feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import select_columns
from offerloom.operators import datasets, feature_groups, outliers
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.vectors import FeatureSet, FeatureSpace
from offerloom.plans import lookalikes
from offerloom.runtime import store_with_row_count, materialize
from offerloom.settings import DEFAULTS, OUTLIER_METHODS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import DEMOGRAPHICS, REGISTRY
from offerloom.sources.table_folder import TableFolder


def _load_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return lookalikes.customers(Inputs(spark, data_dir), settings=settings)


def feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each snapshot column's feature group and whether it is usable, saving the report and group metadata."""
    customers_df = _load_customers(spark, data_dir, settings)
    saved_tables = TableFolder.at(spark, output_dir, "feature-selection").write_all(
        {
            "feature_selection": lambda: feature_groups.build_selection_report(
                customers_df, settings.max_levels
            ),
            "feature_metadata": lambda: FeatureSet.of(customers_df, settings).metadata(
                spark
            ),
        }
    )
    return saved_tables["feature_selection"]


def feature_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weight, feature count and feature names of each feature group."""
    metadata_df = FeatureSet.of(
        lookalikes.snapshot(Inputs(spark, data_dir), settings), settings
    ).metadata(spark)
    names_expr = "array_join(array_sort(feature_names), ', ')"
    return select_columns(
        metadata_df,
        "feature_group",
        "group_weight",
        "feature_count",
        feature_names=names_expr,
    )


def capped_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's numeric features after median imputation, with outliers capped by each of the two methods."""
    customers_df = _load_customers(spark, data_dir, settings)
    return outliers.impute_and_cap(
        customers_df, outliers.compute_feature_statistics(customers_df, settings)
    )


def outlier_treatment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the effect of each outlier method on each numeric feature."""
    customers_df = _load_customers(spark, data_dir, settings)
    return outliers.summarise_outlier_treatment(
        customers_df,
        outliers.compute_feature_statistics(customers_df, settings),
        OUTLIER_METHODS,
    )


def outlier_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute outlier statistics and the five-number summary of each raw numeric feature."""
    return outliers.compute_outlier_diagnostics(
        _load_customers(spark, data_dir, settings), settings
    )


def approx_outlier_caps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate medians and outlier caps in a single pass, for quick profiling of a very large customer base."""
    return outliers.estimate_caps(_load_customers(spark, data_dir, settings))


def weighted_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customer feature vectors in long format, with and without outlier capping."""
    customers_df = _load_customers(spark, data_dir, settings)
    method_by_column = {
        "capped_value": settings.outlier_method,
        "uncapped_value": lookalikes.UNCAPPED,
    }
    return FeatureSpace.fit(
        customers_df, list(method_by_column.values()), settings
    ).long_matrix(customers_df, method_by_column)


def dataset_outlier_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare outlier caps computed per registered dataset to detect drift in feature scale."""
    inputs = Inputs(spark, data_dir).open(REGISTRY, *lookalikes.SNAPSHOT_INPUTS)
    holdings_df = SkewAwareLookup(
        inputs.table(REGISTRY).select("dataset"), ["dataset"]
    ).restrict(lookalikes.holdings(inputs))
    customers_df = store_with_row_count(
        materialize,
        lookalikes.load_customer_tables(inputs).snapshot_per("dataset", holdings_df),
    )
    statistics = outliers.compute_feature_statistics(
        customers_df, settings, by=["dataset"]
    )
    summary_df = outliers.summarise_outlier_treatment(
        customers_df, statistics, [settings.outlier_method], by=["dataset"]
    )
    metadata_df = datasets.dataset_metadata(
        inputs.table(REGISTRY), inputs.table(DEMOGRAPHICS)
    )
    detail_columns = [
        name
        for name in summary_df.columns
        if name not in ("dataset", "feature", "outlier_method")
    ]
    return select_columns(
        summary_df.join(metadata_df, "dataset"),
        "dataset",
        "feature",
        "dataset_role",
        "raw_customer_count",
        *detail_columns
    )
