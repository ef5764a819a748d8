"""Parse landed CSV files, stored as one file per table row, each with its own header.

Spark's CSV reader expects the same header in every file and tolerates malformed quoting, so files are parsed with
regular expressions in the JVM instead. All quantifiers are possessive, so matching takes linear time and constant stack.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from offerloom.functions.cleaning import strip
from offerloom.functions.sql import (
    array_expr,
    constant_array,
    literal,
    named,
    select_columns,
    struct_of,
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\x{FEFF}"

_WHOLE_FILE = rf"\A{_BYTE_ORDER_MARK}?+{_RECORD}(?:{_LINE_END}{_RECORD})*+\z"
_NEXT_RECORD = rf"\G(?:\A{_BYTE_ORDER_MARK})?+(?:{_LINE_END})*+(?!\z)({_RECORD})"
_NEXT_FIELD = rf"\G,({_FIELD})"

# Records are repartitioned in chunks of this size, so that one very large file doesn't create a straggler task.
RECORDS_PER_CHUNK = 1_000


def _split_fields(record: str) -> str:
    """Return a SQL expression that splits a record into fields, preserving quotes."""
    return f"regexp_extract_all(',' || {record}, {literal(_NEXT_FIELD)})"


def _unquote(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _find_header_positions(column_aliases: Mapping[str, Sequence[str]]) -> str:
    """Return a SQL expression for the 1-based header position of each column's first matching alias (null if none)."""
    aliases_expr = f"CAST({array_expr(map(constant_array, column_aliases.values()))} AS ARRAY<ARRAY<STRING>>)"
    return f"transform({aliases_expr}, names -> int(array_position(header, get(array_intersect(names, header), 0))))"


def split_records(
    files_df: DataFrame, column_aliases: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Explode files into one row per data record, adding ``column_count``, ``record_no``, ``record``, ``is_malformed``.

    ``column_aliases`` maps each column to extract to its accepted headers. ``has_<name>`` indicates whether the file
    has one of them, and ``<name>_text`` is the record's value for that column, unquoted and trimmed.

    A file without data records yields one row with a null ``record_no``. Its ``column_count`` is null if the file is
    unreadable: it is null or empty, has an unterminated quote, or has text after a closing quote.
    """
    column_aliases = column_aliases or {}
    passthrough_columns = [name for name in files_df.columns if name != "csv_text"]
    is_readable = f"csv_text RLIKE {literal(_WHOLE_FILE)}"
    lines_expr = f"if({is_readable}, regexp_extract_all(csv_text, {literal(_NEXT_RECORD)}), array())"
    chunk_starts_expr = f"sequence(2, greatest(2, size(lines)), {RECORDS_PER_CHUNK})"
    with_header_df = select_columns(
        select_columns(files_df, *passthrough_columns, lines=lines_expr),
        *passthrough_columns,
        header=f"transform({_split_fields('get(lines, 0)')}, name -> {_unquote('name')})",
        runs=f"transform({chunk_starts_expr}, start -> slice(lines, start, {RECORDS_PER_CHUNK}))",
    )
    chunks_df = select_columns(
        with_header_df,
        *passthrough_columns,
        "runs",
        column_count="array_size(header)",
        places=_find_header_positions(column_aliases),
    )
    chunks_df = chunks_df.selectExpr(
        "* EXCEPT (runs)", "posexplode_outer(runs) AS (run_no, run)"
    )

    values_expr = (
        f"transform(places, at -> {strip(_unquote('try_element_at(fields, at)'))})"
    )
    record_struct = struct_of(
        {
            "record": "run[line]",
            "line": "line",
            "width": "size(fields)",
            "texts": values_expr,
        }
    )
    records_expr = f"inline_outer(transform(transform(run, record -> {_split_fields('record')}), (fields, line) -> {record_struct}))"
    return select_columns(
        chunks_df.repartition("file_id", "run_no").selectExpr(
            "* EXCEPT (run)", records_expr
        ),
        *passthrough_columns,
        "column_count",
        "record",
        record_no=f"bigint(run_no) * {RECORDS_PER_CHUNK} + line + 1",
        is_malformed="width != column_count",
        **{
            f"has_{name}": f"places[{index}] IS NOT NULL"
            for index, name in enumerate(column_aliases)
        },
        **{
            f"{name}_text": f"texts[{index}]"
            for index, name in enumerate(column_aliases)
        },
    )


def file_inventory(files_df: DataFrame) -> DataFrame:
    """Count the columns, records and malformed records in each file. All counts are null for unreadable files."""
    counts_df = (
        split_records(files_df)
        .groupBy("file_id", "file_kind", "column_count")
        .agg(
            *named(
                record_count="count(record_no)",
                malformed_count="count_if(is_malformed)",
            )
        )
    )
    return select_columns(
        counts_df,
        "file_id",
        "file_kind",
        status="if(column_count IS NULL, 'unreadable', 'ok')",
        column_count="column_count",
        record_count="if(column_count IS NULL, NULL, record_count)",
        malformed_count="if(column_count IS NULL, NULL, malformed_count)",
    )
