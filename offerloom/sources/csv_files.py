"""Read and write tables as directories of CSV files with headers, preserving field values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.errors import MissingTableError
from offerloom.functions.sql import select_columns, quoted
from offerloom.sources import files

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap their size.
RECORDS_PER_FILE = 500_000


def export_csv(table: DataFrame, folder: str, name: str) -> None:
    """Write a table as CSV to ``folder/name``, overwriting any previous export.

    Nulls, empty strings and NaN are written as empty fields; arrays, maps and structs are serialized as JSON.
    """
    csv_df = select_columns(
        table,
        **{
            column: _to_csv_field(quoted(column), dtype)
            for column, dtype in table.dtypes
        },
    )
    writer = csv_df.write.options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    )
    path = files.child_path(folder, name)
    writer.mode(files.resolve_write_mode(table.sparkSession, path, ".csv")).csv(path)


def _to_csv_field(column: str, dtype: str) -> str:
    if dtype == "string":
        return f"nullif({column}, '')"
    if dtype in ("double", "float"):
        return f"if(isnan({column}), NULL, {column})"
    return (
        f"to_json({column})" if dtype.startswith(("array", "map", "struct")) else column
    )


def read_export(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    required: bool = True,
) -> DataFrame | None:
    """Read a CSV export with an explicit schema. If it is missing, raise when ``required``, otherwise return None."""
    path = files.child_path(folder, name)
    if not files.exists(spark, path):
        if required:
            raise MissingTableError(f"no CSV export at {path}")
        return None
    strict_options = {
        "lineSep": "\n",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)
