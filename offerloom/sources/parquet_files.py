"""Read a folder of Parquet files with schema evolution.

Spark applies one file's schema to all files, or merges schemas if no types conflict. This module also supports type
changes and column renames between files: files are grouped by schema version, and each group is read with its own schema.
"""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import with_columns, named
from offerloom.runtime import run_concurrently
from offerloom.sources.conform import find_ambiguous_headers
from offerloom.sources.files import read_last_bytes
from offerloom.sources.parts import (
    Part,
    escape_glob_paths,
    positional_names,
    with_file_metadata,
)
from offerloom.sources.schemas import to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def read_schema_versions(
    spark: SparkSession, path: str, declared_schema: dict[str, str]
) -> list[Part]:
    """Return one part per schema version of a file or folder. The usual single-version case reads only the footers."""
    if _read_footer_schema(spark, path) == [
        (name, ARROW_TYPES[dtype]) for name, dtype in declared_schema.items()
    ]:
        return [scan_to_part(spark.read.schema(to_ddl(declared_schema)).parquet(path))]
    merged_df = _try_read_merged(spark, path)
    dfs = _split_by_types(spark, path) if merged_df is None else [merged_df]
    version_groups = (
        _split_by_headers(df, path, find_ambiguous_headers(df.columns, declared_schema))
        for df in dfs
    )
    return [scan_to_part(version) for group in version_groups for version in group]


def scan_to_part(scan: DataFrame) -> Part:
    return Part(
        scan,
        scan.inputFiles,
        lambda: with_columns(
            with_file_metadata(scan), file="origin.file_path", place="origin.row_index"
        ),
    )


def _read_footer_schema(spark: SparkSession, path: str) -> list[tuple] | None:
    """Read column names and types from a single file's footer, avoiding a Spark schema inference job."""
    trailer = read_last_bytes(spark, path, 8)
    if trailer is None or not trailer.endswith(b"PAR1"):
        return None
    footer = read_last_bytes(spark, path, int.from_bytes(trailer[:4], "little") + 8)
    return [
        (field.name, field.type) for field in pq.read_schema(pa.BufferReader(footer))
    ]


def _try_read_merged(
    spark: SparkSession, path: str, files: list[str] | None = None
) -> DataFrame | None:
    """Read ``path``, or only the given ``files``, with schema merging. Return None if column types conflict."""
    reader = spark.read.option("mergeSchema", True)
    try:
        return (
            reader.option("basePath", path).parquet(*escape_glob_paths(files))
            if files
            else reader.parquet(path)
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _split_by_types(spark: SparkSession, path: str) -> list[DataFrame]:
    """Bisect the sorted files until each group's schemas merge. A permanent type change costs O(log n) footer passes."""
    pending_groups, files_by_schema = [sorted(spark.read.text(path).inputFiles())], {}
    while pending_groups:
        halves = [
            half
            for group in pending_groups
            for half in (group[: len(group) // 2], group[len(group) // 2 :])
        ]
        dfs = run_concurrently(
            spark, [partial(_try_read_merged, spark, path, half) for half in halves]
        )
        pending_groups = [half for half, df in zip(halves, dfs) if df is None]
        for half, df in zip(halves, dfs):
            if df is not None:
                files_by_schema.setdefault(tuple(df.dtypes), []).extend(half)
    return run_concurrently(
        spark,
        [
            partial(_try_read_merged, spark, path, files)
            for files in sorted(files_by_schema.values(), key=min)
        ],
    )


def _split_by_headers(df: DataFrame, path: str, headers: list[str]) -> list[DataFrame]:
    """Group files by which of ``headers`` have non-null values. Only those columns are scanned."""
    if not headers or len(df.inputFiles()) < 2:
        return [df]
    column_by_header = dict(zip(df.columns, positional_names(len(df.columns))))
    has_values_exprs = named(
        {
            column_by_header[header]: f"count({column_by_header[header]}) > 0"
            for header in headers
        }
    )
    files_by_mask: dict[tuple, list[str]] = {}
    for file, *non_null_mask in sorted(
        with_file_metadata(df)
        .groupBy("origin.file_path")
        .agg(*has_values_exprs)
        .collect()
    ):
        files_by_mask.setdefault(tuple(non_null_mask), []).append(file)
    return [
        _try_read_merged(df.sparkSession, path, files)
        for files in files_by_mask.values()
    ] or [df]
