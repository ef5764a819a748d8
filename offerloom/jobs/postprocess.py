"""Recompute a saved run's cluster statistics, outlier diagnostics and accuracy without rerunning clustering or k-NN.

Use this job for late-arriving conversions, or to try a different outlier detection method.
"""

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import named
from offerloom.jobs import segment_tables
from offerloom.operators import outliers, profiles
from offerloom.operators.conversions import get_raw_pairs
from offerloom.operators.reshape import combine_summaries
from offerloom.plans import lookalikes
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS
from offerloom.sources.table_folder import TableFolder


def run(
    saved_run: TableFolder,
    inputs: Inputs,
    out: TableFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the reports and return the one-row summary. Conversions are counted exactly as reported."""
    clustered, offers = saved_run.read_all(
        segment_tables.CLUSTERED, segment_tables.OFFERS_TABLE
    )
    cluster_column = segment_tables.get_cluster_column(clustered)
    conversions = get_raw_pairs(inputs.optional(CONVERSIONS))
    with out.saving() as save:
        diagnostics = save(
            "outlier_diagnostics",
            lambda: outliers.compute_outlier_diagnostics(clustered, settings),
        )
        save(
            segment_tables.RANK1_OFFERS_TABLE,
            lambda: profiles.count_first_offers(clustered, offers, cluster_column),
        )
        segment_tables.save_cluster_descriptions(
            save, clustered, cluster_column, wide=False
        )
        rates = segment_tables.save_backtest(save, conversions, offers, settings.top_n)
        summary = combine_summaries(
            clustered.agg(
                *named(
                    customers="count(*)", clusters=f"count(DISTINCT {cluster_column})"
                )
            ),
            offers.agg(*named(recommendation_rows="count(*)")),
            diagnostics.result().agg(
                *named(outlier_values="coalesce(sum(total_outliers), 0)")
            ),
            rates.drop("avg_rank_if_hit"),
        )
        return out.write("run_summary", summary)


def postprocess_saved_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save a run based on the bank's macro clusters, then summarise it from the saved tables alone."""
    inputs = Inputs(spark, data_dir).open(*lookalikes.SNAPSHOT_INPUTS, CONVERSIONS)
    saved_run = TableFolder.at(spark, output_dir, "postprocess")
    customers = lookalikes.customers(inputs, settings=settings)
    with saved_run.saving() as save:
        save(segment_tables.CLUSTERED, customers)
        save(
            segment_tables.OFFERS_TABLE,
            lookalikes.build_macro_cluster_offers(customers, settings),
        )
    return run(saved_run, inputs, saved_run.subfolder("reports"), settings)
