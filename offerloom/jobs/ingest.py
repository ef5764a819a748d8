"""Ingest CSV files from branches into typed tables, quarantining invalid files and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.catalog import FLAG_COLUMNS
from offerloom.operators import ingest
from offerloom.runtime import materialize
from offerloom.sources.inputs import Inputs
from offerloom.sources.landed import file_inventory
from offerloom.sources.schemas import LANDED_FILES, to_ddl
from offerloom.sources.table_folder import SaveFn, TableFolder

HOLDINGS_SCHEMA = to_ddl(
    {
        "file_id": "bigint",
        "record_no": "bigint",
        "customer_id": "bigint",
        "month_period": "string",
    }
    | dict.fromkeys(FLAG_COLUMNS.values(), "int")
)


def _save_rejects(save: SaveFn, validated: DataFrame, file_kind: str) -> None:
    save(f"rejected_{file_kind}_files", ingest.get_rejected_files(validated))
    save(f"rejected_{file_kind}_records", ingest.get_rejected_records(validated))


def save_holdings(files: DataFrame, out: TableFolder) -> DataFrame:
    """Save and return one row per valid holdings record, and save the rejected files and records with reasons."""
    validated = materialize(ingest.validate_holdings(files))
    with out.saving() as save:
        _save_rejects(save, validated, "holdings")
        return out.write(
            "holdings",
            ingest.get_valid_records(validated).to(StructType.fromDDL(HOLDINGS_SCHEMA)),
        )


def save_conversions(files: DataFrame, out: TableFolder) -> DataFrame:
    """Save and return the deduplicated conversions, and save the rejected files and records with reasons."""
    validated = materialize(ingest.validate_conversions(files))
    with out.saving() as save:
        _save_rejects(save, validated, "conversions")
        return out.write("conversions", ingest.deduplicate_conversions(validated))


def run(inputs: Inputs, out: TableFolder) -> DataFrame:
    """Ingest the holdings and conversion files, then save and return the inventory of all files."""
    files = inputs.table(LANDED_FILES)
    save_holdings(files, out)
    save_conversions(files, out)
    return out.write("file_inventory", file_inventory(files))


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns, records and malformed records of each landed file, and flag unreadable files."""
    return file_inventory(Inputs(spark, data_dir).table(LANDED_FILES))


def ingest_holdings_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize holdings files with varying headers into one typed table of customer, month and product flags."""
    return save_holdings(
        Inputs(spark, data_dir).table(LANDED_FILES),
        TableFolder.at(spark, output_dir, "ingest"),
    )


def ingest_conversion_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize conversion files with varying headers and spellings into deduplicated customer-product conversions."""
    return save_conversions(
        Inputs(spark, data_dir).table(LANDED_FILES),
        TableFolder.at(spark, output_dir, "ingest"),
    )
