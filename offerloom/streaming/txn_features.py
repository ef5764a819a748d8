"""Keep the monthly transaction features per customer and product up to date as payments arrive."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_PRODUCT_KEY
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.transactions import (
    build_features_from_totals,
    aggregate_payment_totals,
)
from offerloom.runtime import materialize
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import TRANSACTIONS
from offerloom.sources.table_folder import TableFolder
from offerloom.streaming.live_table import LiveTable


class TransactionFeatures(LiveTable):
    """Maintain monthly transaction features. Payments are aggregated by event time, however late they arrive."""

    source = TRANSACTIONS
    keys = CUSTOMER_MONTH_PRODUCT_KEY

    def __init__(self, folder: TableFolder):
        super().__init__(folder)
        self.totals = KeyedTable(
            folder.spark, folder.path_of("totals"), [*self.keys, "codes"]
        )

    def changes(self, events: DataFrame) -> DataFrame:
        return aggregate_payment_totals(events)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert the updated totals and recompute features for the affected keys. Both steps are idempotent."""
        updated_totals = materialize(batch_df)
        self.totals.upsert(updated_totals, batch_label)
        affected_keys = SkewAwareLookup(
            updated_totals.select(self.keys).distinct(), self.keys
        )
        self.table.upsert(
            build_features_from_totals(self.totals.read(affected_keys)), batch_label
        )


def stream_txn_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all payments and return the transaction features, which match those of a batch run."""
    return TransactionFeatures(
        TableFolder.at(spark, output_dir, "txn-stream")
    ).backfill(Inputs(spark, data_dir))
