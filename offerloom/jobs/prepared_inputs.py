"""Write raw inputs once in a bucketed layout optimised for downstream reads. The output is itself an input folder."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import InputError
from offerloom.plans import lookalikes
from offerloom.runtime import run_concurrently, new_scratch_dir
from offerloom.sources import files
from offerloom.sources.inputs import Inputs
from offerloom.sources.prepared import write_prepared
from offerloom.sources.schemas import SCHEMAS


def run(
    inputs: Inputs,
    output_dir: str,
    num_buckets: int | None = None,
    names: Iterable[str] = tuple(SCHEMAS),
) -> None:
    """Prepare the named inputs that exist, including custom columns. Existing output is never overwritten.

    Each bucket is later read by a single task. ``num_buckets`` defaults to the session's shuffle partition count.
    """
    spark = inputs.open(*names).spark
    paths = {
        name: files.child_path(output_dir, f"{name}.parquet")
        for name in names
        if inputs.has(name, ())
    }
    if existing_paths := [path for path in paths.values() if files.exists(spark, path)]:
        raise InputError(
            f"{existing_paths[0]} exists; prepare each delivery into a new folder"
        )
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def prepare_table(name: str) -> None:
        df = inputs.as_delivered(name, ()).drop(*inputs.delivery(name).absent_columns)
        write_prepared(df, paths[name], inputs.schema(name), num_buckets)

    run_concurrently(spark, [partial(prepare_table, name) for name in paths])


def prepared_customer_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the customer tables, and build the snapshot from them without a shuffle."""
    output_dir = output_dir or new_scratch_dir(spark, "prepared")
    run(Inputs(spark, data_dir), output_dir, names=lookalikes.SNAPSHOT_INPUTS)
    return lookalikes.snapshot(Inputs(spark, output_dir))
