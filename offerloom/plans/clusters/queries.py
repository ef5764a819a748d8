"""Queries that cluster customers and profile the bank's existing clusters."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import FLAG_COLUMNS
from offerloom.operators import cluster_report, kmeans, profiles, quantiles
from offerloom.plans import lookalikes
from offerloom.plans.lookalikes import MACRO_CLUSTER, UNCAPPED, Base
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

SWEPT_CLUSTER_COUNTS = range(2, 11)


def _load_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return lookalikes.customers(Inputs(spark, data_dir), *columns)


def _load_customer_base(
    spark: SparkSession, data_dir: str, outlier_method: str, settings: Settings
) -> Base:
    return Base.of(
        lookalikes.customers(Inputs(spark, data_dir), settings=settings),
        outlier_method,
        settings,
    )


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment all customers by k-means on their outlier-capped vectors, and save the assignments and centres."""
    base = _load_customer_base(
        spark, data_dir, settings.outlier_method, settings
    ).materialized()
    clustering = base.clustering(settings)
    assignments = clustering.assign(base.vectors, base.space.layout)
    saved_tables = TableFolder.at(spark, output_dir, "kmeans").write_all(
        {
            "cluster_assignments": assignments.select(
                "customer_id", "cluster_id", "squared_distance"
            ),
            "cluster_centres": clustering.centre_table(
                spark, base.space.features.names
            ),
        }
    )
    return saved_tables["cluster_assignments"]


def kmeans_centres(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cluster centres from the best of ten k-means initialisations on the uncapped vectors."""
    base = _load_customer_base(spark, data_dir, UNCAPPED, settings).materialized()
    return base.clustering(settings).centre_table(spark, base.space.features.names)


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute k-means cost and cluster balance for k = 2 to 10, to help choose the number of segments."""
    base = _load_customer_base(
        spark, data_dir, settings.outlier_method, settings
    ).materialized()
    return kmeans.build_sweep_table(
        spark, base.clusterings(SWEPT_CLUSTER_COUNTS, settings.seed)
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide profile per cluster: size, holding rates, numeric ranges and most frequent categories."""
    profile_columns = (
        *FLAG_COLUMNS.values(),
        *profiles.SUMMARY_NUMERIC_STATISTICS,
        *profiles.SUMMARY_CATEGORIES,
    )
    customers = _load_customers(spark, data_dir, MACRO_CLUSTER, *profile_columns)
    return profiles.build_wide_profiles(
        customers,
        profiles.compute_cluster_statistics(customers, MACRO_CLUSTER),
        MACRO_CLUSTER,
    )


def cluster_exact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every feature in every cluster, in long format."""
    statistics = profiles.compute_cluster_statistics(
        _load_customers(spark, data_dir), MACRO_CLUSTER
    )
    return statistics.drop("customer_count", "overall_value", "overall_deviation")


def cluster_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, median and max of age, income, risk score and login recency per cluster."""
    customers = _load_customers(spark, data_dir, MACRO_CLUSTER, *profiles.RANGE_COLUMNS)
    statistics = quantiles.describe(
        customers, profiles.RANGE_COLUMNS, {"p50": 0.5}, by=[MACRO_CLUSTER]
    )
    return profiles.get_value_ranges(statistics, MACRO_CLUSTER)


def cluster_holding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each cluster's customers who hold each product."""
    customers = profiles.with_macro_cluster(
        lookalikes.snapshot(Inputs(spark, data_dir))
    )
    return profiles.holding_rates(customers, MACRO_CLUSTER)


def _get_defining_features(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _load_customers(spark, data_dir)
    return profiles.defining_features(
        profiles.compute_cluster_statistics(customers, MACRO_CLUSTER), MACRO_CLUSTER
    )


def defining_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the features that distinguish each cluster from the population; save all rows and each cluster's top ten."""
    output_folder = TableFolder.at(spark, output_dir, "defining-features")
    ranked_features = output_folder.write(
        "defining_features", _get_defining_features(spark, data_dir)
    )
    output_folder.write(
        "top_defining_features", profiles.top_defining_features(ranked_features)
    )
    return ranked_features


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a business name for each cluster from its profile."""
    return cluster_report.with_cluster_name(cluster_profiles(spark, data_dir)).select(
        MACRO_CLUSTER, "cluster_name"
    )


def cluster_differentiators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each cluster's five largest differences from the population as human-readable text."""
    return cluster_report.describe_differentiators(
        _get_defining_features(spark, data_dir), MACRO_CLUSTER
    )


def rank1_by_cluster(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count top-ranked offers per cluster and product, alongside how many customers already hold the product."""
    customers = lookalikes.customers(Inputs(spark, data_dir), settings=settings)
    return profiles.count_first_offers(
        customers,
        lookalikes.build_macro_cluster_offers(customers, settings),
        MACRO_CLUSTER,
    )
