"""Build business summaries from the cluster profiles of saved runs."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from offerloom.jobs.segment_tables import (
    RANK1_OFFERS_TABLE,
    PROFILES_TABLE,
    TOP_FEATURES_TABLE,
    get_cluster_column,
)
from offerloom.operators import profiles
from offerloom.operators.cluster_report import cluster_summary
from offerloom.plans import lookalikes
from offerloom.plans.lookalikes import MACRO_CLUSTER
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

log = logging.getLogger(__name__)


def run(root: TableFolder, run_names: Iterable[str]) -> dict[str, DataFrame]:
    """Write a ``cluster_summary`` to each named run folder and return the summaries keyed by run name.

    Runs without profiles or defining features are skipped. Runs without rank-1 offer counts report no most common offer.
    """
    summaries = {}
    for run_name in run_names:
        folder = root.subfolder(run_name)
        if not (folder.has(PROFILES_TABLE) and folder.has(TOP_FEATURES_TABLE)):
            log.warning(
                "skipping %s: it has no cluster profiles or defining features",
                folder.path,
            )
            continue
        profiles_df, top_features_df = folder.read_all(
            PROFILES_TABLE, TOP_FEATURES_TABLE
        )
        rank1_offers_df = (
            folder.read(RANK1_OFFERS_TABLE) if folder.has(RANK1_OFFERS_TABLE) else None
        )
        summary_df = cluster_summary(
            profiles_df,
            top_features_df,
            rank1_offers_df,
            get_cluster_column(profiles_df),
        )
        summaries[run_name] = folder.write("cluster_summary", summary_df)
    return summaries


def cluster_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the profiles of the bank's own macro clusters as a run, then summarise that run."""
    root = TableFolder.at(spark, output_dir, "cluster-report")
    run_name = "macro_clusters"
    customers = lookalikes.customers(Inputs(spark, data_dir))

    def count_rank1_offers() -> DataFrame:
        return profiles.count_first_offers(
            customers,
            lookalikes.build_macro_cluster_offers(customers, settings),
            MACRO_CLUSTER,
        )

    with root.subfolder(run_name).saving() as save:
        save(RANK1_OFFERS_TABLE, count_rank1_offers)
        statistics_df = materialize(
            profiles.compute_cluster_statistics(customers, MACRO_CLUSTER)
        )
        save(
            PROFILES_TABLE,
            profiles.build_wide_profiles(customers, statistics_df, MACRO_CLUSTER),
        )
        defining_features_df = profiles.defining_features(statistics_df, MACRO_CLUSTER)
        save(TOP_FEATURES_TABLE, profiles.top_defining_features(defining_features_df))
    return run(root, [run_name])[run_name]
