"""Nearest neighbour queries across all customers and within the bank-defined macro clusters."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.functions.sql import with_columns, select_columns
from offerloom.operators import votes
from offerloom.operators.reshape import union_with_label
from offerloom.plans import lookalikes
from offerloom.plans.lookalikes import MACRO_CLUSTER, UNCAPPED, Base, ClusterSearch
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs

SMALL_REFERENCE_LIMIT = 100

_EDGE_COLUMNS = ("customer_id", "neighbor_rank", "neighbor_id", "similarity")


def _build_uncapped_base(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Base:
    return Base.of(
        lookalikes.customers(Inputs(spark, data_dir), settings=settings),
        UNCAPPED,
        settings,
    )


def _build_cluster_search(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ClusterSearch:
    return ClusterSearch.in_macro_clusters(
        lookalikes.customers(Inputs(spark, data_dir), settings=settings), settings
    )


def knn_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each customer's exact nearest neighbours across all customers by cosine similarity."""
    return select_columns(
        _build_uncapped_base(spark, data_dir, settings).neighbors(settings.neighbors),
        *_EDGE_COLUMNS,
    )


def approx_knn_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate ``knn_neighbors`` with high recall, for customer bases too large for all-pairs comparison."""
    search = _build_uncapped_base(spark, data_dir, settings).approximate_search(
        settings.neighbors, settings
    )
    return select_columns(search.neighbors(), *_EDGE_COLUMNS)


def neighbor_recall_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the recall/cost trade-off of the approximate search, to help choose a target recall before running it."""
    return (
        _build_uncapped_base(spark, data_dir, settings)
        .approximate_search(settings.neighbors, settings)
        .recall_curve()
    )


def knn_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each product by the similarity-weighted vote of the customer's nearest neighbours."""
    base = _build_uncapped_base(spark, data_dir, settings)
    votes_df = votes.aggregate_votes(base.lookalikes(settings.neighbors, settings))
    return votes.compute_vote_scores(votes.voters(base.vectors), votes_df).select(
        *votes.VOTE_COLUMNS
    )


def neighbor_explanations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each customer's nearest neighbours with a cosine similarity per feature group."""
    base = _build_uncapped_base(spark, data_dir, settings).materialized()
    edges_df = materialize(base.lookalikes(votes.EXPLAINED_NEIGHBORS, settings))
    return votes.explain_neighbors(edges_df, base.vectors, base.space.features)


def knn_cluster_blend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return offers for three models: k-NN vote, macro cluster holding rates and a blend of both."""
    return lookalikes.build_blended_offers(
        lookalikes.customers(Inputs(spark, data_dir), settings=settings), settings
    )


def cluster_reference_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cluster's candidate neighbours, sampled at the configured limit and at ``SMALL_REFERENCE_LIMIT``."""
    customers_df = lookalikes.customers(
        Inputs(spark, data_dir), "customer_id", MACRO_CLUSTER, settings=settings
    )
    limits = (settings.reference_limit, SMALL_REFERENCE_LIMIT)
    reference_df = union_with_label(
        lookalikes.mark_reference_samples(customers_df, limits, settings.seed),
        "reference_limit",
    ).filter("is_reference")
    return select_columns(
        reference_df,
        "reference_limit",
        "customer_id",
        MACRO_CLUSTER,
        "cluster_size",
        "is_sampled",
    )


def cluster_knn_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each customer's nearest neighbours in the reference sample of their macro cluster."""
    edges_df = _build_cluster_search(spark, data_dir, settings).edges
    return select_columns(
        edges_df,
        "customer_id",
        "neighbor_rank",
        MACRO_CLUSTER,
        "neighbor_id",
        "similarity",
    )


def cluster_knn_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each product by k-NN vote within the customer's macro cluster, with vote and sample statistics."""
    scores_df = _build_cluster_search(spark, data_dir, settings).scores()
    scores_df = with_columns(
        scores_df,
        neighbors_available=f"int(least(reference_size - 1, {settings.neighbors}))",
    )
    vote_columns = (
        "has_product",
        "knn_score",
        "neighbor_support",
        "avg_similarity",
        "top_similarity",
    )
    sample_columns = (
        "neighbors_available",
        "reference_size",
        "cluster_size",
        "is_sampled",
    )
    return select_columns(
        scores_df, *CUSTOMER_PRODUCT_KEY, MACRO_CLUSTER, *vote_columns, *sample_columns
    )


def cluster_knn_top_n(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's top N unheld products by k-NN vote within their macro cluster."""
    return lookalikes.build_macro_cluster_offers(
        lookalikes.customers(Inputs(spark, data_dir), settings=settings), settings
    )
