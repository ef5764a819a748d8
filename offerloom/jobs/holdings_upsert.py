"""Incrementally upsert holdings files into one table, so that re-sent and corrected files replace earlier values."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY, FLAG_COLUMNS
from offerloom.functions.sql import constant_array, literal
from offerloom.operators.ingest import (
    UNKNOWN_MONTH,
    validate_holdings,
    get_valid_records,
)
from offerloom.operators.reshape import get_first_per_key
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import LANDED_FILES
from offerloom.sources.table_folder import TableFolder

BACKLOG_BATCHES = 3

_FLAGS = tuple(FLAG_COLUMNS.values())


class HoldingsStore:
    """Stores one row per customer and month, from the latest file containing that key, and a log of loaded files.

    Merges are idempotent and independent of load order. The log is updated last, so a failure between the two
    writes only causes the next load to merge the same files again, with the same result.
    """

    def __init__(self, folder: TableFolder):
        self.holdings = KeyedTable(
            folder.spark, folder.path_of("holdings"), CUSTOMER_MONTH_KEY
        )
        self.loaded_files = KeyedTable(
            folder.spark, folder.path_of("loaded_files"), ["file_id"]
        )

    def load(self, files: DataFrame) -> None:
        """Merge the holdings files that have not been loaded yet."""
        files = files.filter("file_kind = 'holdings'")
        if self.loaded_files.exists():
            files = files.join(self.loaded_files.read(), "file_id", "left_anti")
        records = get_valid_records(validate_holdings(files)).filter(
            f"month_period != '{UNKNOWN_MONTH}'"
        )
        records = records.select(
            *CUSTOMER_MONTH_KEY, "loaded_at", "file_id", "record_no", *_FLAGS
        )
        self.holdings.merge(_get_latest_records(records), _get_latest_records, "files")
        self.loaded_files.upsert(
            files.select("file_id", "file_name", "loaded_at"), "files"
        )

    def read(self) -> DataFrame:
        return self.holdings.read().select(
            *CUSTOMER_MONTH_KEY, *_FLAGS, "file_id", "record_no"
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return each key's first record from the latest file, breaking arrival-time ties by the highest file ID."""
    return get_first_per_key(
        records, CUSTOMER_MONTH_KEY, order="loaded_at DESC, file_id DESC, record_no"
    )


def _batch_by_arrival(files: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split files by arrival time into at most ``num_batches`` batches with roughly equal file counts."""
    if num_batches == 1:
        return [files]
    percentiles = constant_array(i / num_batches for i in range(1, num_batches))
    cutoffs = files.selectExpr(
        f"CAST(percentile_approx(loaded_at, {percentiles}) AS ARRAY<STRING>)"
    ).first()[0]
    cutoff_conditions = [
        f"loaded_at <= TIMESTAMP_NTZ {literal(cutoff)}"
        for cutoff in dict.fromkeys(cutoffs or ())
    ]
    batch_conditions = zip(["false", *cutoff_conditions], [*cutoff_conditions, "true"])
    return [
        files.filter(f"NOT ({arrived_by_start}) AND {arrived_by_end}")
        for arrived_by_start, arrived_by_end in batch_conditions
    ]


def run(inputs: Inputs, folder: TableFolder, num_batches: int = 1) -> DataFrame:
    """Merge new files in up to ``num_batches`` batches and return the table. Each batch is committed separately."""
    store = HoldingsStore(folder)
    for batch in _batch_by_arrival(inputs.table(LANDED_FILES), num_batches):
        store.load(batch)
    return store.read()


def holdings_file_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all landed holdings files in batches and return each customer's monthly holdings."""
    return run(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "holdings-store"),
        BACKLOG_BATCHES,
    )
