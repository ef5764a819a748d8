"""Compute product scores and explanations from nearest-neighbour votes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_PRODUCT_KEY, FLAG_COLUMNS
from offerloom.functions.arithmetic import (
    cosine,
    safe_divide,
    zero_if_held,
    weighted_sum,
)
from offerloom.functions.sql import (
    array_expr,
    with_columns,
    named,
    select_columns,
    struct_of,
)
from offerloom.operators.feature_groups import (
    CATEGORICAL,
    DIGITAL,
    HOLDINGS,
    NUMERIC,
    TRANSACTION,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.neighbors import is_query_expr
from offerloom.operators.ranking import ranking_keys, unpack_with_ranks
from offerloom.operators.reshape import (
    bitmask_contains,
    pack_by_product,
    pack_by_slot,
    unpack,
)
from offerloom.operators.vectors import FeatureSet
from offerloom.settings import Settings

EXPLAINED_NEIGHBORS = 5

# Maps each look-alike model to its score column.
SIMILARITY_MODELS = {
    "knn": "knn_score",
    "cluster": "cluster_score",
    "blended": "blended_score",
}

VOTE_COLUMNS = (
    *CUSTOMER_PRODUCT_KEY,
    "has_product",
    "raw_score",
    "knn_score",
    "neighbor_support",
    "avg_holder_similarity",
    "avg_similarity",
    "top_similarity",
)

_COSINE_COLUMNS = {
    HOLDINGS: "holdings_cosine",
    NUMERIC: "numeric_cosine",
    CATEGORICAL: "categorical_cosine",
    DIGITAL: "digital_cosine",
    TRANSACTION: "transaction_cosine",
}


def aggregate_votes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each customer's edges into one row of packed votes and the ``nearest`` neighbours for explanations."""

    def holds_product_expr(slot: int) -> str:
        return bitmask_contains("neighbor_holdings", slot)

    def neighbor_expr(rank: int) -> str:
        fields = {
            name: f"max({name}) FILTER (WHERE neighbor_rank = {rank})"
            for name in ("neighbor_id", "similarity")
        }
        return struct_of({"neighbor_rank": str(rank), **fields})

    agg_exprs = named(
        all_similarity="sum(similarity)",
        avg_similarity="avg(similarity)",
        top_similarity="max(similarity)",
        holder_similarity=pack_by_slot(
            lambda slot: f"sum(similarity * {holds_product_expr(slot)})"
        ),
        neighbor_support=pack_by_slot(
            lambda slot: f"int(sum({holds_product_expr(slot)}))"
        ),
        nearest=array_expr(map(neighbor_expr, range(1, EXPLAINED_NEIGHBORS + 1))),
    )
    return edges.groupBy("customer_id", *by).agg(*agg_exprs)


def explode_nearest_neighbors(vote_totals: DataFrame) -> DataFrame:
    """Explode the ``nearest`` array into one row per customer and neighbour."""
    return vote_totals.selectExpr("customer_id", "inline(nearest)").filter(
        "neighbor_id IS NOT NULL"
    )


def voters(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed for voting, dropping features whose names could collide with score columns."""
    required_columns = dict.fromkeys(
        ["customer_id", *FLAG_COLUMNS.values(), *extra_columns]
    )
    return select_columns(
        customers, *required_columns, searches=is_query_expr(customers)
    )


def compute_vote_scores(
    customers: DataFrame, vote_totals: DataFrame, by: Sequence[str] = (), top_n: int = 0
) -> DataFrame:
    """Score every product for each query customer by the similarity-weighted share of neighbours who hold it.

    ``customers`` must contain ``customer_id`` and the holding flags; other non-vector columns are passed through.
    Customers without neighbours score 0. If ``top_n`` is set, that many unheld products get a ``recommendation_rank``,
    ordered by score, then support, then catalog order.
    """
    query_customers = customers.filter(is_query_expr(customers)).drop(
        "numbers", "levels"
    )
    customer_votes = query_customers.join(
        vote_totals.drop("nearest"), ["customer_id", *by], "left"
    )
    customer_votes = with_columns(
        customer_votes, has_product=pack_by_product(FLAG_COLUMNS.get)
    )
    sort_keys = ranking_keys(
        lambda slot: safe_divide(f"holder_similarity[{slot}]", "all_similarity"),
        lambda slot: f"coalesce(neighbor_support[{slot}], 0)",
    )
    vote_share = safe_divide("holder_similarity", "all_similarity")
    return with_columns(
        (
            unpack_with_ranks(customer_votes, sort_keys, top_n)
            if top_n
            else unpack(customer_votes)
        ),
        raw_score=vote_share,
        knn_score=zero_if_held(vote_share),
        neighbor_support="coalesce(neighbor_support, 0)",
        avg_holder_similarity=safe_divide("holder_similarity", "neighbor_support"),
        avg_similarity="coalesce(avg_similarity, 0D)",
        top_similarity="coalesce(top_similarity, 0D)",
    )


def offered(scores: DataFrame) -> DataFrame:
    return scores.filter("recommendation_rank IS NOT NULL")


def compute_blended_scores(
    customers: DataFrame,
    vote_totals: DataFrame,
    cluster_column: str,
    settings: Settings,
) -> DataFrame:
    """Extend ``compute_vote_scores`` with the holding rate of the customer's cluster and a weighted blend of the two."""
    agg_exprs = named(
        cluster_rate=pack_by_product(lambda code: f"avg({FLAG_COLUMNS[code]})"),
        members="count(*)",
    )
    customers_with_rates = SkewAwareLookup(
        customers.groupBy(cluster_column).agg(*agg_exprs), [cluster_column], "members"
    ).attach(voters(customers, cluster_column))
    blend_expr = weighted_sum(
        dict(zip(("knn_score", "cluster_rate"), settings.blend_weights))
    )
    scores = compute_vote_scores(customers_with_rates, vote_totals)
    return with_columns(
        scores,
        cluster_score=zero_if_held("cluster_rate"),
        blended_score=zero_if_held(blend_expr),
    )


def explain_neighbors(
    edges: DataFrame, vectors: DataFrame, features: FeatureSet
) -> DataFrame:
    """Compute the cosine similarity within each feature group for every customer-neighbour pair.

    ``edges`` is read twice and should be materialized.
    """

    def group_cosine_expr(group: str) -> str:
        if group == CATEGORICAL:
            # The lambda also stops codegen from putting all cosines in one method too large for the JVM to compile.
            matching_levels = "array_remove(zip_with(own.levels, other.levels, (a, b) -> a = b), false)"
            return f"try_divide(array_size({matching_levels}), {len(features.levels)})"
        indices = [
            i
            for i, name in enumerate(features.number_columns)
            if features.groups[name] == group
        ]
        return cosine(
            [f"own.numbers[{i}]" for i in indices],
            [f"other.numbers[{i}]" for i in indices],
        )

    vector_expr = "struct(numbers, levels)"
    # When many customers are identical, they share the same few neighbours, which skews the join key.
    neighbor_counts = edges.groupBy("neighbor_id").agg(*named(uses="count(*)"))
    neighbor_vectors = neighbor_counts.join(
        select_columns(vectors, neighbor_id="customer_id", other=vector_expr),
        "neighbor_id",
    )
    pairs = SkewAwareLookup(neighbor_vectors, ["neighbor_id"], "uses").attach(edges)
    pairs = pairs.join(
        select_columns(vectors, "customer_id", own=vector_expr), "customer_id"
    )
    cosine_exprs = {
        column: group_cosine_expr(group) for group, column in _COSINE_COLUMNS.items()
    }
    return select_columns(
        pairs,
        "customer_id",
        "neighbor_rank",
        "neighbor_id",
        "similarity",
        **cosine_exprs,
    )
