"""Detect drift in monthly customer features and input propensity scores relative to a baseline month.

A warning means the feed should be inspected or the model retrained; it never fails the job.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY, PROPENSITY_COLUMNS
from offerloom.errors import NotEnoughDataError
from offerloom.functions.sql import literal, create_empty_df, select_columns
from offerloom.operators.drift import DriftProfile
from offerloom.operators.propensity import pack_propensity
from offerloom.operators.reshape import left_join_all
from offerloom.plans import monthly
from offerloom.runtime import run_concurrently, materialize
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import PROPENSITY
from offerloom.sources.table_folder import TableFolder

WARNING_THRESHOLD = 0.1
REPORT_COLUMNS = {
    **dict.fromkeys(("month_period", "feature", "baseline_month"), "string"),
    **dict.fromkeys(
        ("psi", "ks_distance", "missing_share", "baseline_missing_share"), "double"
    ),
    "status": "string",
}


def run(
    inputs: Inputs,
    out: TableFolder,
    baseline: str | None = None,
    months: Sequence[str] | None = None,
    warning_level: float = WARNING_THRESHOLD,
) -> DataFrame:
    """Return the drift report for ``months`` (default: all later months) against ``baseline`` (default: the earliest).

    Writes ``bin_counts`` and ``drift_report`` to each month's folder; the baseline gets bin ``edges`` and no report.
    """
    score_exprs = {
        name: f"propensity_score[{index}]"
        for index, name in enumerate(PROPENSITY_COLUMNS.values())
    }
    propensity = select_columns(
        pack_propensity(inputs.optional(PROPENSITY)), *CUSTOMER_MONTH_KEY, **score_exprs
    )
    features = materialize(
        left_join_all(
            monthly.build_profile_features(inputs), [propensity], CUSTOMER_MONTH_KEY
        )
    )
    row_counts = dict(features.groupBy("month_period").count().collect())
    if missing_months := sorted({baseline, *(months or ())} - {None, *row_counts}):
        raise NotEnoughDataError(
            f"there are no customer features for {missing_months[0]}"
        )
    if not row_counts:
        return create_empty_df(inputs.spark, REPORT_COLUMNS)
    baseline = baseline or min(row_counts)
    months = sorted(
        set(months or (month for month in row_counts if month > baseline)) - {baseline}
    )

    dtypes = dict(features.drop(*CUSTOMER_MONTH_KEY).dtypes)
    categorical_columns = [name for name, dtype in dtypes.items() if dtype == "string"]
    numeric_columns = [name for name in dtypes if name not in categorical_columns]
    drift = DriftProfile(
        features,
        numeric_columns,
        categorical_columns,
        {month: row_counts[month] for month in [baseline, *months]},
    )
    report = materialize(drift.report(warning_level))

    tables_by_month = {
        month: {"drift_report": report.filter(f"month_period = {literal(month)}")}
        for month in months
    }
    tables_by_month[baseline] = {"edges": drift.edges()}
    write_tasks = [
        partial(
            out.subfolder(month).write_all,
            tables | {"bin_counts": drift.bin_counts(month)},
        )
        for month, tables in tables_by_month.items()
    ]
    run_concurrently(inputs.spark, write_tasks)
    return report


def feature_drift_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each feature's distribution drift between the first month and every later month."""
    return run(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "feature-drift")
    )
