"""Feature, cluster and offer tables shared by the look-alike jobs."""

from functools import partial

from pyspark.sql import DataFrame

from offerloom.functions.sql import select_columns
from offerloom.operators import hit_rates, offer_reports, profiles, projection
from offerloom.operators.feature_groups import numeric_columns
from offerloom.operators.kmeans import Clustering
from offerloom.operators.vectors import FeatureSet
from offerloom.plans.lookalikes import Base
from offerloom.runtime import store_with_row_count
from offerloom.settings import Settings
from offerloom.sources.table_folder import SaveFn, TableFolder

CLUSTERED = "customer_clusters"
OFFERS_TABLE = "offers"
PROFILES_TABLE = "cluster_profiles"
TOP_FEATURES_TABLE = "top_defining_features"
RANK1_OFFERS_TABLE = "rank1_by_cluster"

CLUSTER_COLUMN = "cluster_id"
PREVIEW_ROWS = 1_000


def get_cluster_column(df: DataFrame) -> str:
    """Return the name of a saved run's k-means cluster column, falling back to the bank's macro cluster."""
    return CLUSTER_COLUMN if CLUSTER_COLUMN in df.columns else "macro_cluster"


def save_snapshot(out: TableFolder, snapshot: DataFrame) -> DataFrame:
    """Save the snapshot and read it back, so that downstream steps benefit from column pruning."""
    return store_with_row_count(partial(out.write, "customer_snapshot"), snapshot)


def save_features(save: SaveFn, base: Base) -> None:
    """Save the feature matrix, a short preview, the feature index and the feature group metadata."""
    features = base.space.features
    spark = base.vectors.sparkSession
    matrix = features.sparse_matrix(base.vectors)
    save("feature_matrix", matrix)
    save(
        "feature_matrix_preview",
        lambda: matrix.orderBy("customer_id").limit(PREVIEW_ROWS),
    )
    save("feature_index", lambda: features.index(spark))
    save("feature_metadata", lambda: features.metadata(spark))


def save_clusters(
    out: TableFolder,
    save: SaveFn,
    snapshot: DataFrame,
    base: Base,
    clustering: Clustering,
) -> DataFrame:
    """Save the assignments, centroids and holding rates, and return the saved snapshot with cluster ids."""
    space = base.space
    save(
        "cluster_centres",
        lambda: clustering.centre_table(out.spark, space.features.names),
    )
    assignments = clustering.assign(
        space.with_vectors(snapshot, base.outlier_method), space.layout
    )
    clustered = store_with_row_count(
        partial(out.write, CLUSTERED),
        select_columns(assignments, *snapshot.columns, CLUSTER_COLUMN),
    )
    save(
        "cluster_holding_rates",
        lambda: profiles.holding_rates(clustered, CLUSTER_COLUMN),
    )
    return clustered


def save_cluster_descriptions(
    save: SaveFn, clustered: DataFrame, cluster_column: str, wide: bool = True
) -> None:
    """Save each cluster's statistics, value ranges and defining features and, if ``wide``, its one-row profile."""
    statistics = save(
        "cluster_exact_values",
        lambda: profiles.compute_cluster_statistics(clustered, cluster_column),
    )
    defining_features = save(
        "defining_features",
        lambda: profiles.defining_features(statistics.result(), cluster_column),
    )
    save(
        TOP_FEATURES_TABLE,
        lambda: profiles.top_defining_features(defining_features.result()),
    )
    save(
        "cluster_ranges",
        lambda: profiles.get_value_ranges(statistics.result(), cluster_column),
    )
    if wide:
        save(
            PROFILES_TABLE,
            lambda: build_full_profiles(clustered, statistics.result(), cluster_column),
        )


def build_full_profiles(
    clustered: DataFrame, statistics: DataFrame, cluster_column: str
) -> DataFrame:
    """Build wide profiles with the mean of each numeric column and the mode of each profiled categorical column."""
    numeric_stats = (
        dict.fromkeys(numeric_columns(clustered), ("avg",))
        | profiles.SUMMARY_NUMERIC_STATISTICS
    )
    categorical_columns = dict.fromkeys(
        [*profiles.PROFILED_CATEGORIES, *profiles.get_profiled_categories(clustered)]
    )
    return profiles.build_wide_profiles(
        clustered, statistics, cluster_column, numeric_stats, list(categorical_columns)
    )


def save_backtest(
    save: SaveFn, conversions: DataFrame, offers: DataFrame, top_n: int
) -> DataFrame:
    """Save each conversion's rank and the derived reports, and return the hit rates as one row."""
    evaluated = save(
        "judged_conversions", hit_rates.judge(conversions, offers, top_n)
    ).result()
    save("rank1_confusion", lambda: hit_rates.rank1_confusion(evaluated))
    save("hit_rate_by_product", lambda: hit_rates.hits_by_product(evaluated))
    rates = hit_rates.hit_rates(evaluated, top_n)
    save("hit_rates", lambda: hit_rates.as_metric_rows(rates))
    return rates


def save_chart_data(
    save: SaveFn,
    vectors: DataFrame,
    features: FeatureSet,
    scores: DataFrame,
    score_column: str,
    settings: Settings,
) -> None:
    """Save the chart data that no other table provides: the customer map and the score histogram."""
    save(
        "customer_map",
        lambda: projection.customer_map(vectors, CLUSTER_COLUMN, features, settings),
    )
    save("score_histogram", lambda: offer_reports.score_histogram(scores, score_column))
