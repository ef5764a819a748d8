"""Report how each source column maps to the declared schema, and which values would be lost in casting.

The readers map headers and cast types silently. Run this job on new input files to preview those conversions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import MissingTableError
from offerloom.functions.sql import with_columns, case_when, named
from offerloom.operators.reshape import union_with_label, union_all
from offerloom.sources.conform import profile_column_conformance
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from offerloom.sources.table_folder import TableFolder

REPORT_KEY = ("table_name", "column_name", "origin", "delivered_as", "delivered_type")


def check_columns(
    inputs: Inputs, table_names: Iterable[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Return one row per distinct column mapping in each input, with counts from ``conform.profile_column_conformance``.

    The ``status`` is FAIL if a job would fail: a required column is missing or an identifier doesn't conform to its type.
    It is WARN if values would be lost or truncated, or a required column is entirely empty, and PASS otherwise.
    Failed checks don't stop this job, and missing inputs produce no rows.
    """
    profiles = {}
    for name in table_names:
        if parts := inputs.parts(name):
            profiles[name] = union_all(
                profile_column_conformance(
                    part, inputs.schema(name), REQUIRED_COLUMNS[name]
                )
                for part in parts
            )
    if not profiles:
        raise MissingTableError(f"there is no input in {inputs.folder}")

    sums = named(
        {name: f"sum({name})" for name in ("row_count", "value_count", "misfit_count")}
    )
    rule_columns = ("is_required", "is_strict")
    totals_df = (
        union_with_label(profiles, "table_name")
        .groupBy(*REPORT_KEY, *rule_columns)
        .agg(*sums, *named(misfit_example="min(misfit_example)"))
    )
    fail_condition = (
        "is_required AND origin = 'absent' OR is_strict AND misfit_count > 0"
    )
    warn_condition = (
        "misfit_count > 0 OR is_required AND value_count = 0 AND row_count > 0"
    )
    return with_columns(
        totals_df,
        status=case_when(
            [(fail_condition, "'FAIL'"), (warn_condition, "'WARN'")], "'PASS'"
        ),
    ).drop(*rule_columns)


def run(inputs: Inputs, out: TableFolder) -> DataFrame:
    return out.write("column_checks", check_columns(inputs))


def column_check_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the origin, completeness and type conformance of every input column, scanning each input once."""
    return run(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "column-check")
    )
