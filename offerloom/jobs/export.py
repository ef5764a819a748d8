"""Export tables as CSV with a header row for analysts and downstream systems."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.runtime import run_concurrently, new_scratch_dir
from offerloom.sources.csv_files import export_csv, read_export
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import DEMOGRAPHICS
from offerloom.sources.table_folder import TableFolder


def run(
    source_folder: TableFolder, export_dir: str, tables: Sequence[str] | None = None
) -> None:
    """Export the named tables (default: all) from a job's output folder."""
    names = tables or source_folder.names()
    export_tasks = [
        partial(export_csv, table, export_dir, name)
        for name, table in zip(names, source_folder.read_all(*names))
    ]
    run_concurrently(source_folder.spark, export_tasks)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the demographics table to CSV and read it back."""
    demographics = Inputs(spark, data_dir).table(DEMOGRAPHICS)
    export_dir = output_dir or new_scratch_dir(spark, "export")
    export_csv(demographics, export_dir, DEMOGRAPHICS)
    return read_export(spark, export_dir, DEMOGRAPHICS, demographics.schema)
