"""Track each product's daily digital funnel, deduplicating redelivered page visits."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.arithmetic import indicator
from offerloom.functions.sql import array_expr, with_columns, named
from offerloom.operators.clicks import extract_product_visits
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CLICKS
from offerloom.sources.table_folder import TableFolder
from offerloom.streaming.live_table import LiveTable

# Each visit's contribution to the daily measures.
_MEASURES = {
    "visits": "1",
    "cta_clicks": indicator("cta_clicked"),
    "applications": indicator("application_started"),
    "bookings": indicator("booking_completed"),
    "total_seconds": "seconds",
}


def _row_hash(clicks_df: DataFrame) -> str:
    """Return a SQL expression that hashes all columns except ``loaded_at``. Adding 0 normalizes -0.0 to 0.0."""
    column_types = clicks_df.drop("loaded_at").dtypes
    value_exprs = (
        f"string({name} + 0D)" if dtype == "double" else f"string({name})"
        for name, dtype in column_types
    )
    return f"unhex(sha2(to_json({array_expr(value_exprs)}), 256))"


class DailyFunnel(LiveTable):
    """Aggregates visits by event date and product. Rows that differ only in ``loaded_at`` count as one visit."""

    source = CLICKS
    keys = ["click_date", "product_code"]

    def changes(self, events_df: DataFrame) -> DataFrame:
        """Deduplicate each micro-batch's visits and set ``is_new`` on those not seen in an earlier batch.

        Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
        redelivered visit can't overload one task. In a stream, ``current_timestamp`` identifies the micro-batch.
        """
        visits_df = extract_product_visits(
            with_columns(
                events_df.filter("click_ts IS NOT NULL"), visit=_row_hash(events_df)
            )
        )
        visits_df = with_columns(
            visits_df,
            _MEASURES,
            click_date="date(click_ts)",
            batch="current_timestamp()",
        )
        return visits_df.groupBy("visit", *self.keys, *_MEASURES).agg(
            *named(is_new="min(batch) = max(batch)")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        measures_df = batch_df.filter("is_new").select(*self.keys, *_MEASURES)
        if self.table.exists():
            measures_df = measures_df.unionByName(self.table.read())
        self.table.replace(
            measures_df.groupBy(*self.keys).agg(
                *named({name: f"sum({name})" for name in _MEASURES})
            ),
            label,
        )


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all page visits and return visit counts, funnel actions and time on page per day and product."""
    return DailyFunnel(TableFolder.at(spark, output_dir, "funnel-stream")).backfill(
        Inputs(spark, data_dir)
    )
