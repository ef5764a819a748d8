"""Inputs stored for reuse: typed, partitioned by month, and bucketed by customer.

Tables with the same bucketing are deduplicated, averaged and joined by customer without a shuffle, and partition
pruning limits a single-month job to that month's files. Spark tracks bucketing only in its catalog, so each table
includes a layout file that the reading session uses to register it.
"""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.cleaning import is_month
from offerloom.functions.sql import with_columns, quoted
from offerloom.sources import files

LAYOUT_FILE = ".layout.json"

# Partition columns and their validity conditions. Invalid values become null, as no job distinguishes them from null.
_MONTH_PARTITION_CONDITIONS = {
    "month_period": is_month("month_period"),
    "snap_year": "snap_year BETWEEN 1000 AND 9999",
    "snap_month": "snap_month BETWEEN 1 AND 12",
}


def write_prepared(
    df: DataFrame, path: str, declared_schema: dict[str, str], num_buckets: int
) -> None:
    """Write an input and its layout file to a new folder.

    Only monthly tables are bucketed. Event tables can be skewed towards one customer, which would overload a bucket.
    """
    spark = df.sparkSession
    partition_columns = [
        name
        for name in _MONTH_PARTITION_CONDITIONS
        if name in declared_schema and name in df.columns
    ]
    df = with_columns(
        df,
        {
            name: f"if({_MONTH_PARTITION_CONDITIONS[name]}, {name}, NULL)"
            for name in partition_columns
        },
    )
    layout = {
        "id": uuid.uuid4().hex,
        "schema": df.schema.toNullable().toDDL(),
        "columns": df.columns,
        "months": partition_columns,
        "buckets": (
            num_buckets
            if "row_no" in declared_schema and "customer_id" in df.columns
            else 0
        ),
    }
    if layout["buckets"]:
        name = f"offerloom_{layout['id']}"
        writer = (
            df.repartition(num_buckets, "customer_id")
            .write.bucketBy(num_buckets, "customer_id")
            .sortBy("customer_id")
        )
        writer.saveAsTable(
            name,
            "parquet",
            partitionBy=partition_columns,
            path=files.qualify_path(spark, path),
        )
        # Dropping an external table removes its catalog entry but keeps its files.
        spark.sql(f"DROP TABLE {name}")
    else:
        df.write.parquet(path, partitionBy=partition_columns)
    files.write_text_file(
        spark, files.child_path(path, LAYOUT_FILE), json.dumps(layout)
    )


def is_prepared(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.child_path(path, LAYOUT_FILE))


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    layout = json.loads(
        files.read_text_file(spark, files.child_path(path, LAYOUT_FILE))
    )
    location = files.qualify_path(spark, path)
    columns = map(quoted, layout["columns"])
    if not layout["buckets"]:
        return spark.read.schema(layout["schema"]).parquet(path).select(*columns)

    name = f"offerloom_{hashlib.sha256((layout['id'] + location).encode()).hexdigest()[:32]}"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(layout['months'])})" if layout["months"] else ""
    )
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({layout['schema']}) USING parquet {partition_clause} "
        f"CLUSTERED BY (customer_id) SORTED BY (customer_id) INTO {int(layout['buckets'])} BUCKETS LOCATION '{escaped_location}'"
    )
    if partition_clause:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*columns)
