"""Build the customer snapshot, feature vectors and look-alike scores from raw inputs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from offerloom.catalog import COUNT_COLUMNS
from offerloom.errors import MissingColumnError
from offerloom.functions.sql import constant_array, with_columns, inline_rows
from offerloom.operators import neighbors, votes
from offerloom.operators.approximate import ApproximateSearch
from offerloom.operators.holdings import select_holding_flags
from offerloom.operators.ingest import UNKNOWN_MONTH
from offerloom.operators.kmeans import (
    STARTS,
    STARTS_WITH_OUTLIERS,
    Clustering,
    fit_kmeans,
)
from offerloom.operators.profiles import MACRO_CLUSTER_SOURCE, with_macro_cluster
from offerloom.operators.ranking import select_top_offers_per_model
from offerloom.operators.reshape import left_join_all, union_all
from offerloom.operators.snapshot import CustomerTables
from offerloom.operators.vector_jobs import FeatureTable
from offerloom.operators.vectors import FeatureSpace
from offerloom.runtime import run_concurrently, store_with_row_count, materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import DEMOGRAPHICS, HOLDINGS, LEDGER, LOGINS

CUSTOMER_INPUTS = (DEMOGRAPHICS, LOGINS, LEDGER)
SNAPSHOT_INPUTS = (HOLDINGS, *CUSTOMER_INPUTS)
MACRO_CLUSTER = "macro_cluster"
UNCAPPED = "none"
# Ingestion metadata columns, which are not customer attributes.
METADATA_COLUMNS = ("row_no", "dataset")


def holdings(inputs: Inputs) -> DataFrame:
    """Load holdings, requiring at least one product count column. Products without a column are treated as not held."""
    holdings_df = inputs.open(*SNAPSHOT_INPUTS).table(HOLDINGS, ["customer_id"])
    if not any(inputs.has(HOLDINGS, [column]) for column in COUNT_COLUMNS.values()):
        raise MissingColumnError(
            f"{inputs.delivery(HOLDINGS).path} has none of {', '.join(COUNT_COLUMNS.values())}"
        )
    return holdings_df


def load_customer_tables(
    inputs: Inputs, settings: Settings = DEFAULTS
) -> CustomerTables:
    """Load the customer tables with the standard schema or their source columns. Missing tables are read as empty."""
    read_table = inputs.as_delivered if settings.own_columns else inputs.optional
    are_bucketed = inputs.has(HOLDINGS, ()) and inputs.delivery(HOLDINGS).is_prepared
    tables = CustomerTables(
        *(read_table(name, ["customer_id"]) for name in CUSTOMER_INPUTS),
        are_bucketed=are_bucketed,
    )
    return (
        tables.with_all_columns([*METADATA_COLUMNS, *settings.exclude])
        if settings.own_columns
        else tables
    )


def snapshot(inputs: Inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the customer snapshot. Only holdings are required; without month columns they form one 'unknown' period."""
    holdings_df = holdings(inputs)
    tables = load_customer_tables(inputs, settings)
    if inputs.has(HOLDINGS, ["snap_year", "snap_month"]):
        return tables.snapshot(holdings_df, settings.snapshot_month)
    return tables.describe(select_holding_flags(holdings_df), UNKNOWN_MONTH)


def customers(
    inputs: Inputs, *columns: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize the snapshot with the bank-defined macro clusters, selecting only ``columns`` if given."""
    return store_with_row_count(
        materialize,
        with_macro_cluster(snapshot(inputs, settings)).select(*columns or ["*"]),
    )


def build_backtest_customers(
    inputs: Inputs, conversions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build the ``customers`` table for a backtest against ``conversions_df``.

    All customers are used to fit the feature space and are candidate neighbours. Only offers to converted customers
    are evaluated, so only those customers are flagged as queries for the neighbour search.
    """
    converters_df = with_columns(
        conversions_df.select("customer_id").distinct(), searches="true"
    )
    flagged_df = left_join_all(
        snapshot(inputs, settings), [converters_df], ["customer_id"]
    )
    return store_with_row_count(
        materialize,
        with_macro_cluster(with_columns(flagged_df, searches="searches IS NOT NULL")),
    )


@dataclass(frozen=True)
class Base:
    """The full customer base with its feature vectors and fitted feature space."""

    vectors: DataFrame
    space: FeatureSpace
    outlier_method: str
    stored: FeatureTable | None = None

    @classmethod
    def of(
        cls, customers_df: DataFrame, outlier_method: str, settings: Settings
    ) -> "Base":
        space = FeatureSpace.fit(customers_df, [outlier_method], settings)
        return cls(
            space.with_vectors(customers_df, outlier_method), space, outlier_method
        )

    def materialized(self) -> "Base":
        """Return a copy that keeps only the vectors, materialized to avoid recomputation on repeated reads."""
        feature_table = self.stored or FeatureTable.save(
            self.vectors, self.space.features
        )
        return replace(self, vectors=feature_table.vectors, stored=feature_table)

    def neighbors(self, count: int) -> DataFrame:
        return neighbors.find_exact_neighbors(self.vectors, self.space, count)

    def approximate_search(self, count: int, settings: Settings) -> ApproximateSearch:
        return ApproximateSearch.tune(self.vectors, self.space, count, settings)

    def lookalikes(self, count: int, settings: Settings) -> DataFrame:
        """Find nearest neighbours across all customers, using exact search unless ``settings.approximate`` is set."""
        return (
            self.approximate_search(count, settings).neighbors()
            if settings.approximate
            else self.neighbors(count)
        )

    def clusterings(
        self, cluster_counts: Sequence[int], seed: int
    ) -> dict[int, Clustering]:
        num_starts = STARTS_WITH_OUTLIERS if self.outlier_method == UNCAPPED else STARTS
        return fit_kmeans(
            self.materialized().stored, self.space, cluster_counts, seed, num_starts
        )

    def clustering(self, settings: Settings) -> Clustering:
        return self.clusterings([settings.clusters], settings.seed)[settings.clusters]


@dataclass(frozen=True)
class ClusterSearch:
    """Within-cluster k-NN results: customers with a reference sample flag, and their neighbours from that sample."""

    sampled: DataFrame
    edges: DataFrame

    @classmethod
    def in_macro_clusters(
        cls, customers_df: DataFrame, settings: Settings
    ) -> "ClusterSearch":
        return cls.within(
            customers_df,
            FeatureSpace.fit(customers_df, [settings.outlier_method], settings),
            settings,
        )

    @classmethod
    def within(
        cls, customers_df: DataFrame, space: FeatureSpace, settings: Settings
    ) -> "ClusterSearch":
        vectors_df = space.with_vectors(customers_df, settings.outlier_method)
        voters_df = votes.voters(
            vectors_df, "month_period", MACRO_CLUSTER, *neighbors.VECTOR_COLUMNS
        )
        cluster_sizes = space.summary.level_sizes.get(MACRO_CLUSTER_SOURCE)
        sampled_df = neighbors.with_reference_sample(
            voters_df,
            MACRO_CLUSTER,
            settings.reference_limit,
            settings.seed,
            cluster_sizes,
        )
        return cls(
            sampled_df,
            neighbors.find_neighbors_within_clusters(
                sampled_df, MACRO_CLUSTER, space, settings
            ),
        )

    def scores(self, top_n: int = 0) -> DataFrame:
        return votes.compute_vote_scores(
            self.sampled, votes.aggregate_votes(self.edges), top_n=top_n
        )

    def offers(self, top_n: int) -> DataFrame:
        return votes.offered(self.scores(top_n))


def mark_reference_samples(
    customers_df: DataFrame, limits: Iterable[int], seed: int
) -> dict[int, DataFrame]:
    """Flag the reference sample of each macro cluster, returning one DataFrame per sample size limit."""
    limits = sorted(set(limits))
    sampling_tasks = [
        partial(
            neighbors.with_reference_sample, customers_df, MACRO_CLUSTER, limit, seed
        )
        for limit in limits
    ]
    return dict(
        zip(limits, run_concurrently(customers_df.sparkSession, sampling_tasks))
    )


def build_macro_cluster_offers(
    customers_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build offers ranked by k-NN vote within each macro cluster."""
    offers_df = ClusterSearch.in_macro_clusters(customers_df, settings).offers(
        settings.top_n
    )
    detail_columns = ("knn_score", "neighbor_support", "is_sampled")
    return offers_df.select(
        "customer_id",
        "recommendation_rank",
        MACRO_CLUSTER,
        "product_code",
        *detail_columns,
    )


def build_blended_offers(customers_df: DataFrame, settings: Settings) -> DataFrame:
    """Build offers for three models: k-NN across all customers, macro cluster holding rates and a blend of both."""
    base = Base.of(customers_df, UNCAPPED, settings)
    votes_df = votes.aggregate_votes(base.lookalikes(settings.neighbors, settings))
    scores_df = votes.compute_blended_scores(
        customers_df, votes_df, MACRO_CLUSTER, settings
    )
    offers_df = select_top_offers_per_model(
        scores_df, ["customer_id"], votes.SIMILARITY_MODELS, settings.top_n
    )
    key_columns = ("model_name", "customer_id", "recommendation_rank")
    return offers_df.select(
        *key_columns, MACRO_CLUSTER, "product_code", "recommendation_score"
    )


def build_offers_per_trial(
    customers_df: DataFrame, trials: Sequence[Settings]
) -> DataFrame:
    """Build offers as in ``build_macro_cluster_offers`` for each trial, with the trial index as ``model_name``.

    Trials may differ in outlier method, reference limit and neighbour count. Trials that differ only in neighbour count
    share one search at the largest k, since the results for a smaller k are a prefix of its results.
    """
    spark = customers_df.sparkSession
    shared_settings = trials[0]
    trial_groups: dict[tuple[str, int], dict[int, Settings]] = {}
    for index, trial in enumerate(trials):
        trial_groups.setdefault((trial.outlier_method, trial.reference_limit), {})[
            index
        ] = trial
    space = FeatureSpace.fit(
        customers_df, sorted({method for method, _ in trial_groups}), shared_settings
    )

    def aggregate_trial_votes(group: dict[int, Settings]) -> DataFrame:
        max_k_trial = max(group.values(), key=lambda trial: trial.neighbors)
        edges_df = ClusterSearch.within(customers_df, space, max_k_trial).edges
        trials_expr = inline_rows(
            {"model_name": str(index), "voters": str(trial.neighbors)}
            for index, trial in group.items()
        )
        return votes.aggregate_votes(
            edges_df.selectExpr("*", trials_expr).filter("neighbor_rank <= voters"),
            by=["model_name"],
        )

    customer_trials_df = votes.voters(customers_df).selectExpr(
        "*", f"explode({constant_array(range(len(trials)))}) AS model_name"
    )
    votes_df = union_all(
        run_concurrently(
            spark,
            [partial(aggregate_trial_votes, group) for group in trial_groups.values()],
        )
    )
    return votes.offered(
        votes.compute_vote_scores(
            customer_trials_df, votes_df, ["model_name"], shared_settings.top_n
        )
    )
