"""Checkpoint pipeline stages so that an interrupted run can be resumed."""

import json
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.sources import files

# Written last, so it also serves as the stage's success marker.
SCHEMA_FILE = "_schema.json"


def load_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame], **options: str
) -> DataFrame:
    """Load a stage's output from ``folder``, computing and saving it first if no previous attempt completed.

    Nothing is deleted: partial output is left in place, and the next attempt writes to ``<folder>.2``, and so on.
    """
    for attempt in count(1):
        path = folder if attempt == 1 else f"{folder}.{attempt}"
        if not files.exists(spark, path):
            result = compute()
            result.write.parquet(path, **options)
            files.write_text_file(
                spark, files.child_path(path, SCHEMA_FILE), result.schema.json()
            )
        if schema := files.read_text_file(spark, files.child_path(path, SCHEMA_FILE)):
            schema = StructType.fromJson(json.loads(schema))
            return spark.read.schema(schema).parquet(path).to(schema.toNullable())
