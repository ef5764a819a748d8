"""Maintain each customer's latest holdings, so that offers never include a product they already hold."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.holdings import get_latest_holdings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import HOLDINGS
from offerloom.sources.table_folder import TableFolder
from offerloom.streaming.live_table import LiveTable


class CurrentHoldings(LiveTable):
    """Keeps each customer's latest row, even if they stop appearing. Late rows for older months are ignored."""

    source = HOLDINGS
    keys = ["customer_id"]

    def changes(self, events_df: DataFrame) -> DataFrame:
        return get_latest_holdings(events_df)


def stream_current_holdings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all monthly rows and return each customer's holdings for their own latest month."""
    return CurrentHoldings(
        TableFolder.at(spark, output_dir, "holdings-stream")
    ).backfill(Inputs(spark, data_dir))
