"""Rebuild point-in-time customer snapshots for past months to prevent data leakage in backtests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.snapshot import get_holding_months
from offerloom.plans import lookalikes
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder


def run(
    inputs: Inputs,
    out: TableFolder,
    month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save and return snapshots for ``month`` (default: all holdings months), each in a table named after its month.

    Falls back to the latest holdings month if ``month`` has no holdings. Tables for other months are left unchanged.
    """
    holdings = lookalikes.holdings(inputs)
    tables = lookalikes.load_customer_tables(inputs, settings)
    months = get_holding_months(holdings, tables.demographics)
    if not months:
        return tables.snapshot(holdings)
    target_months = (
        [month if month in months else max(months)] if month else list(months)
    )
    snapshots = out.write_all(
        {
            period: partial(
                tables.until(period).in_month, holdings, period, months[period]
            )
            for period in target_months
        }
    )
    return inputs.spark.read.schema(snapshots[target_months[0]].schema).parquet(
        *map(out.path_of, target_months)
    )


def snapshot_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Return one row per customer and holdings month, using only data up to and including that month."""
    return run(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "snapshots"), month
    )
