"""Fit customer segments on one month, assign a later month's customers to them, and report segment migration.

Refitting every month changes segment ids and boundaries. With a saved model, a change of segment reflects a change
in the customer's features.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import NotEnoughDataError
from offerloom.functions.sql import (
    with_columns,
    case_when,
    named,
    create_empty_df,
    select_columns,
)
from offerloom.operators.segment_model import SegmentModel
from offerloom.operators.snapshot import get_holding_months
from offerloom.plans import lookalikes
from offerloom.runtime import row_count
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

MODEL = "segment_model"
FITTED = "fitted_assignments"
MIGRATION_COLUMNS = {
    "customer_id": "bigint",
    "customer_status": "string",
    "previous_cluster_id": "int",
    "cluster_id": "int",
    "squared_distance": "double",
}


def fit(
    inputs: Inputs, model_folder: TableFolder, settings: Settings = DEFAULTS
) -> None:
    """Cluster the customers as of the snapshot month, and save the model and their assignments."""
    customers = lookalikes.customers(inputs, settings=settings)
    outlier_method = settings.outlier_method
    if not row_count(customers):
        raise NotEnoughDataError("no holdings row names a customer and a month")
    base = lookalikes.Base.of(customers, outlier_method, settings).materialized()
    space = base.space
    clustering = base.clustering(settings)
    model_folder.write_all(
        {
            MODEL: SegmentModel(
                space.features, space.scalings[outlier_method], clustering.means
            ).as_table(inputs.spark),
            FITTED: clustering.assign(base.vectors, space.layout).drop(
                "holdings", "numbers", "levels"
            ),
        }
    )


def apply(
    inputs: Inputs,
    model_folder: TableFolder,
    out: TableFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign the snapshot month's customers to segments using a saved model, and save and return the migration."""
    model, fitted = model_folder.read_all(MODEL, FITTED)
    assignments = out.write(
        "assignments",
        SegmentModel.from_table(model).place(lookalikes.snapshot(inputs, settings)),
    )
    joined = select_columns(
        fitted, "customer_id", previous_cluster_id="cluster_id"
    ).join(assignments, "customer_id", "full")
    status = case_when(
        [("cluster_id IS NULL", "'left'"), ("previous_cluster_id IS NULL", "'new'")],
        "'continuing'",
    )
    migration = out.write(
        "migration",
        with_columns(joined, customer_status=status).select(*MIGRATION_COLUMNS),
    )
    migration_counts = migration.groupBy("previous_cluster_id", "cluster_id").agg(
        *named(customers="count(*)")
    )
    out.write("migration_counts", migration_counts)
    return migration


def segment_migration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's segment in the two latest months, using a model fitted on the earlier one."""
    inputs = Inputs(spark, data_dir)
    out = TableFolder.at(spark, output_dir, "segment-migration")
    months = list(
        get_holding_months(
            lookalikes.holdings(inputs),
            lookalikes.load_customer_tables(inputs).demographics,
        )
    )
    if len(months) < 2:
        return create_empty_df(spark, MIGRATION_COLUMNS)
    fit(inputs, out.subfolder("model"), replace(settings, snapshot_month=months[-2]))
    return apply(
        inputs,
        out.subfolder("model"),
        out,
        replace(settings, snapshot_month=months[-1]),
    )
