"""Run data quality checks on the raw inputs and report whether they are ready for scoring."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import input_checks
from offerloom.operators.reshape import union_all
from offerloom.sources import schemas
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

# Inputs whose customer IDs should all exist in the demographics table.
LINKED_INPUTS = (
    schemas.PROPENSITY,
    schemas.HOLDINGS,
    schemas.LEDGER,
    schemas.TRANSACTIONS,
    schemas.LOGINS,
    schemas.CLICKS,
)
CHECKED_INPUTS = (
    schemas.DEMOGRAPHICS,
    *LINKED_INPUTS,
    schemas.CONVERSIONS,
    schemas.METADATA,
)


def get_table_sizes(inputs: Inputs, names: tuple[str, ...]) -> DataFrame:
    """Return the row count and source column count of each input. Absent inputs get the status MISSING."""
    return union_all(
        (
            input_checks.check_table_size(
                name, inputs.table(name, ()), inputs.delivery(name).column_count
            )
            if inputs.has(name, ())
            else input_checks.report_missing_table(inputs.spark, name)
        )
        for name in names
    )


def run_input_checks(inputs: Inputs) -> DataFrame:
    """Check table sizes, referential integrity, holding rates and propensity ranges, and add the readiness status."""
    inputs.open(*CHECKED_INPUTS)
    available_tables = {
        name: inputs.table(name, ()) for name in LINKED_INPUTS if inputs.has(name, ())
    }
    results = [get_table_sizes(inputs, CHECKED_INPUTS)]
    if available_tables:
        results.append(
            input_checks.check_referential_integrity(
                inputs.optional(schemas.DEMOGRAPHICS, ()), available_tables
            )
        )
    if schemas.HOLDINGS in available_tables:
        results.append(
            input_checks.check_holding_rates(available_tables[schemas.HOLDINGS])
        )
    if schemas.PROPENSITY in available_tables:
        results.append(
            input_checks.check_propensity_ranges(available_tables[schemas.PROPENSITY])
        )
    return input_checks.with_readiness(union_all(results))


def run(inputs: Inputs, out: TableFolder) -> DataFrame:
    """Save and return the check results. Failed checks do not fail the job."""
    return out.write("input_checks", run_input_checks(inputs))


def raw_input_check_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per check and subject, plus a final row with the overall readiness status."""
    return run(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "input-check")
    )
