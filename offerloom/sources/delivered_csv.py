"""Read input CSV files in parallel, including large multiline files.

Spark can only split a CSV file across tasks if no quoted field contains a line break, and it applies one file's header
to all files. A distributed pre-scan therefore finds each file's header and detects multiline records. Files without
them use Spark's native splitting. Large multiline files are split here, after detecting which lines start inside a
quoted field (``csv_quotes.py``). Only small, compressed or misquoted files are read by a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_csv

from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    in_list,
    select_columns,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import window_clause, with_running_totals
from offerloom.runtime import run_concurrently
from offerloom.sources.csv_files import CSV_OPTIONS
from offerloom.sources.csv_quotes import (
    is_single_record,
    with_quote_state,
    find_misquoted_files,
)
from offerloom.sources.files import is_directory
from offerloom.sources.parts import (
    Part,
    escape_glob_paths,
    positional_names,
    with_file_metadata,
)
from offerloom.sources.table_folder import TableFolder

BY_LINES = "by lines"
STITCHED = "stitched"
WHOLE = "whole"

_POSITION_COLUMNS = dict(
    file="origin.file_path",
    bucket="origin.file_block_start",
    arrival="monotonically_increasing_id()",
)


def read_as_text(spark: SparkSession, path: str) -> list[Part]:
    """Read a CSV file or directory with all columns as strings, using each file's own header."""
    file_groups: dict[tuple, list[str]] = {}
    for file, header_hash, method in sorted(inspect_csv_files(spark, path).collect()):
        file_groups.setdefault((header_hash, method), []).append(file)

    def read_group(files: list[str], method: str) -> list[Part]:
        return (
            _read_multiline_csv(spark, path, files)
            if method == STITCHED
            else [_read_native_csv(spark, path, files, method)]
        )

    group_parts = run_concurrently(
        spark,
        [
            partial(read_group, files, method)
            for (_, method), files in file_groups.items()
        ],
    )
    return [part for parts in group_parts for part in parts] or [
        _read_native_csv(spark, path, [], WHOLE)
    ]


def inspect_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``header`` hash and read ``method`` for each non-blank ``file``."""
    lines_df = select_columns(
        with_file_metadata(spark.read.text(path)), line="column_0", **_POSITION_COLUMNS
    ).filter("trim(line) != ''")
    # Multiline headers can't be compared by their first line, so hash the path to put the file in its own group.
    lines_df = with_columns(
        with_columns(lines_df, is_record=is_single_record("line")),
        header="xxhash64(if(is_record, line, file))",
    )
    blocks_df = lines_df.groupBy("file", "bucket").agg(
        *named(header="min_by(header, arrival)", is_plain="every(is_record)")
    )
    method_expr = case_when(
        [("every(is_plain)", literal(BY_LINES)), ("count(*) > 1", literal(STITCHED))],
        literal(WHOLE),
    )
    return blocks_df.groupBy("file").agg(
        *named(header="min_by(header, bucket)", method=method_expr)
    )


def _read_native_csv(
    spark: SparkSession, path: str, files: list[str], method: str
) -> Part:
    """Read the files with Spark's built-in CSV reader."""
    scan = (
        _create_reader(spark, path)
        .options(**CSV_OPTIONS, multiLine=method == WHOLE)
        .csv(escape_glob_paths(files) or path)
    )
    return Part(scan, scan.inputFiles, partial(_with_row_numbers, scan))


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a reader that preserves partition columns when reading a subset of a directory's files."""
    return (
        spark.read.option("basePath", path) if is_directory(spark, path) else spark.read
    )


def _with_row_numbers(scan: DataFrame) -> DataFrame:
    """Number each file's rows without shuffling them, offsetting in-block positions by the row count of earlier blocks.

    The rows are staged first to keep block assignments stable and avoid re-parsing the CSV in downstream queries.
    """
    columns = positional_names(len(scan.columns))
    staging_folder = TableFolder.at(scan.sparkSession, None, "parsed-csv")
    rows_df = staging_folder.write(
        "rows", select_columns(with_file_metadata(scan), *columns, **_POSITION_COLUMNS)
    )
    blocks_df = rows_df.groupBy("file", "bucket").agg(
        *named(size="count(*)", first="min(arrival)")
    )
    offsets_df = select_columns(
        blocks_df,
        "file",
        "bucket",
        "size",
        shift=f"sum(size) {window_clause(['file'], 'bucket')} - size - first",
    )
    return select_columns(
        SkewAwareLookup(offsets_df, ["file", "bucket"], "size").attach(rows_df),
        *columns,
        "file",
        place="arrival + shift",
    )


def _read_multiline_csv(spark: SparkSession, path: str, files: list[str]) -> list[Part]:
    """Read multiline CSV files line by line, reassembling each record before parsing it."""
    scan = _create_reader(spark, path).text(escape_glob_paths(files), lineSep="\n")
    file_metadata_expr = f"struct({', '.join([*positional_names(len(scan.columns))[1:], 'origin.file_path'])})"
    lines_df = with_quote_state(
        select_columns(
            with_file_metadata(scan),
            line="column_0",
            folder=file_metadata_expr,
            **_POSITION_COLUMNS,
        )
    )
    misquoted_files = find_misquoted_files(lines_df)
    parts = (
        [_read_native_csv(spark, path, misquoted_files, WHOLE)]
        if misquoted_files
        else []
    )
    if valid_files := sorted(set(files) - set(misquoted_files)):
        headers = _read_native_csv(spark, path, valid_files[:1], WHOLE).table.columns
        columns = positional_names(len(headers))
        csv_schema = ", ".join(
            f"{name} string" for name in columns[: len(headers) - len(scan.columns[1:])]
        )
        records_df = _records(
            lines_df.filter(f"NOT {in_list('file', misquoted_files)}")
        ).filter("place >= 0")
        parsed_df = records_df.withColumn(
            "fields", from_csv("text", csv_schema, CSV_OPTIONS)
        )
        rows_df = parsed_df.select("fields.*", "folder.*", "place").toDF(
            *columns, "file", "place"
        )
        rows_df = TableFolder.at(spark, None, "parsed-csv").write("rows", rows_df)
        parts.append(
            Part(
                rows_df.select(*columns).toDF(*headers),
                lambda: valid_files,
                lambda: rows_df,
            )
        )
    return parts


def _records(lines_df: DataFrame) -> DataFrame:
    """Return each record's ``text`` and row index (``place``, -1 for the header), skipping blank lines between records."""
    lines_df = lines_df.filter(r"starts_inside OR line NOT IN ('', '\r')")
    numbered_df = with_running_totals(
        lines_df, ["file"], "arrival", {"record_no": "int(NOT starts_inside)"}
    )
    text_expr = r"array_join(sort_array(collect_list(struct(bucket, arrival, line))).line, '\n')"
    records_df = numbered_df.groupBy("folder", "record_no").agg(*named(text=text_expr))
    # For CRLF files, normalize line endings inside fields to LF to match Spark's CSV reader.
    normalized_expr = r"if(endswith(text, '\r'), replace(left(text, length(text) - 1), '\r\n', '\n'), text)"
    return select_columns(
        records_df, "folder", text=normalized_expr, place="record_no - 2"
    )
