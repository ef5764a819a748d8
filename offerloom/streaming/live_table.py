"""Shared streaming utilities: read a directory as a stream and apply each micro-batch to a table exactly once."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerloom.errors import InputError
from offerloom.runtime import store_with_row_count, materialize, row_count
from offerloom.sources import files
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import to_ddl
from offerloom.sources.table_folder import TableFolder

BACKFILL_BATCHES = 3
BACKFILL_ROWS_PER_FILE = 1_000_000


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: dict[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the given schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(folder)


class LiveTable(ABC):
    """Base class for a keyed table that is incrementally updated from a single input stream.

    The streaming checkpoint is stored alongside the table. A restart replays at most the last micro-batch, and a
    batch that has already been applied is skipped, so input is neither lost nor double-counted.
    """

    source: str
    keys: list[str]

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.table = KeyedTable(folder.spark, folder.path_of("table"), self.keys)

    @abstractmethod
    def changes(self, events: DataFrame) -> DataFrame:
        """Return the streaming aggregation whose updated rows make up each micro-batch."""

    def read(self) -> DataFrame:
        """Read the table as of the last applied micro-batch."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert a micro-batch. In overrides, the write that ``has_applied`` checks for must come last."""
        self.table.upsert(batch_df, batch_label)

    def has_applied(self, batch_label: str) -> bool:
        return self.table.last_label() == batch_label

    def events(
        self,
        source_dir: str,
        schema: dict[str, str],
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read ``source_dir`` as a stream. The checkpoint tracks its files, so the table can't switch sources."""
        spark = self.folder.spark
        marker_path = self.folder.path_of("_source")
        source_dir = files.qualify_path(spark, source_dir)
        recorded_dir = files.read_text_file(spark, marker_path)
        if not recorded_dir:
            files.write_text_file(spark, marker_path, source_dir)
        elif recorded_dir != source_dir:
            raise InputError(
                f"{self.folder.path} follows {recorded_dir}; use a new output folder for {source_dir}"
            )
        return read_stream(spark, source_dir, schema, files_per_batch)

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )
        return (
            writer.option("checkpointLocation", self.folder.path_of("progress"))
            .trigger(**trigger)
            .start()
        )

    def backfill(
        self, inputs: Inputs, num_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Stream a stored input's unprocessed rows in about ``num_batches`` micro-batches and return the table.

        A directory of Parquet files with the declared schema is streamed in place, regardless of its file count. Any
        other input must be copied to a staging directory alongside the table, which all later runs then use.
        """
        spark = inputs.spark
        source_df = inputs.table(self.source)
        delivery = inputs.delivery(self.source)
        source_dir = self.folder.path_of("backfill")
        if (
            delivery.is_as_declared
            and files.is_directory(spark, delivery.path)
            and not files.exists(spark, source_dir)
        ):
            source_dir = delivery.path
        else:
            _stage_new_rows(source_df, source_dir, num_batches)
        files_per_batch = math.ceil(len(files.entries(spark, source_dir)) / num_batches)
        self.start(
            self.events(source_dir, inputs.schema(self.source), files_per_batch)
        ).awaitTermination()
        return self.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        if self.has_applied(batch_label):
            # The state store only advances if the batch is evaluated, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_label)


def _stage_new_rows(source_df: DataFrame, folder: str, num_batches: int) -> None:
    """Append the rows not yet staged in ``folder``. Diffing the rows also recovers from an interrupted copy."""
    spark, new_df = source_df.sparkSession, source_df
    if files.entries(spark, folder):
        staged_df = spark.read.schema(source_df.schema).parquet(folder)
        if not staged_df.exceptAll(source_df).isEmpty():
            raise InputError(
                f"rows streamed from {folder} have been changed or removed; use a new output folder"
            )
        new_df = store_with_row_count(materialize, source_df.exceptAll(staged_df))
        if not row_count(new_df):
            return
    rows_per_file = min(
        BACKFILL_ROWS_PER_FILE, math.ceil(row_count(new_df) / num_batches)
    )
    new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, mode="append"
    )
