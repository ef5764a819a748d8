"""Detect which CSV lines start inside a quoted field, processing all file blocks in parallel.

Each line is evaluated for both start states: outside and inside a quoted field. Its state transition either preserves
the state, flips it, or sets it unconditionally (e.g. a line with a bare ``5"`` at the end of a field). A sequence of
lines composes to one of the same three transitions, so each block is aggregated independently and only the block
summaries need a sequential prefix scan.
"""

from pyspark.sql import DataFrame

from offerloom.functions.cleaning import is_full_match
from offerloom.functions.sql import with_columns, literal, named, select_columns
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import window_clause
from offerloom.runtime import materialize

_QUOTE = literal('"')
_OPEN_FIELD = '"[^"]*+(?:""[^"]*+)*+'
# A quote only opens a quoted field as its first character; elsewhere in an unquoted field it is a literal.
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,\r]*+)'


def is_record(expr: str) -> str:
    """Build a SQL predicate that checks whether a string is a complete, correctly quoted CSV record."""
    return is_full_match(expr, rf"{_FIELD}(?:,{_FIELD})*+\r?")


def is_single_record(line_expr: str) -> str:
    """Build the ``is_record`` predicate for a line without carriage returns, skipping the regex if it has no quotes."""
    return f"(NOT contains({line_expr}, {_QUOTE}) OR {is_record(line_expr)})"


def with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` flags for whether each ``line`` starts or ends in a quoted field.

    Lines within a ``file`` are ordered by ``bucket`` (the file block), then by ``arrival``.
    """
    end_states_df = with_columns(
        lines_df,
        from_outside=f"contains(line, {_QUOTE}) AND {_ends_inside_quotes('line')}",
        from_inside=f"NOT contains(line, {_QUOTE}) OR {_ends_inside_quotes(f'concat({_QUOTE}, line)')}",
    )
    flips_expr = "int(from_outside AND NOT from_inside)"
    sets_expr = "if(from_outside = from_inside, int(from_inside), NULL)"
    transitions_df = select_columns(
        end_states_df, *lines_df.columns, flips=flips_expr, sets=sets_expr
    )
    line_states_df = materialize(
        _accumulate_quote_state(transitions_df, ["file", "bucket"], "arrival")
    )

    block_aggs = named(
        size="count(*)", flips="max(flips)", sets="max_by(anchor + flips, arrival)"
    )
    block_states_df = _accumulate_quote_state(
        line_states_df.groupBy("file", "bucket").agg(*block_aggs), ["file"], "bucket"
    )
    entry_states_df = select_columns(
        block_states_df,
        "file",
        "bucket",
        "size",
        entry="coalesce(anchor_before, 0) + flips_before",
    )
    return select_columns(
        SkewAwareLookup(entry_states_df, ["file", "bucket"], "size").attach(
            line_states_df
        ),
        *lines_df.columns,
        starts_inside="(coalesce(anchor_before, entry) + flips_before) % 2 = 1",
        ends_inside="(coalesce(anchor, entry) + flips) % 2 = 1",
    )


def find_misquoted_files(lines_df: DataFrame) -> list[str]:
    """Return files with an unclosed quoted field or text after a closing quote, given ``with_quote_state`` output."""
    balanced_line = (
        f"concat(if(starts_inside, {_QUOTE}, ''), line, if(ends_inside, {_QUOTE}, ''))"
    )
    block_aggs = named(
        is_sound=f"every({is_record(balanced_line)})",
        ends_inside="max_by(ends_inside, arrival)",
    )
    is_valid = "every(is_sound) AND NOT max_by(ends_inside, bucket)"
    file_validity_df = (
        lines_df.groupBy("file", "bucket")
        .agg(*block_aggs)
        .groupBy("file")
        .agg(*named(is_sound=is_valid))
    )
    return sorted(row.file for row in file_validity_df.filter("NOT is_sound").collect())


def _ends_inside_quotes(expr: str) -> str:
    return is_full_match(expr, f"(?:{_FIELD},)*+{_OPEN_FIELD}")


def _accumulate_quote_state(
    transitions_df: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Compute the cumulative quote state per window partition, both including and excluding the current row.

    An odd ``anchor + flips`` means inside a quoted field. ``anchor`` overrides the initial state and is null until
    a transition with a non-null ``sets`` is reached.
    """
    running_window = window_clause(partition_by, order_by)
    lag_window = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
    cumulative_df = with_columns(
        with_columns(transitions_df, flips=f"sum(flips) {running_window}"),
        anchor=f"last(sets + flips, true) {running_window}",
    )
    return with_columns(
        cumulative_df,
        flips_before=f"lag(flips, 1, 0) {lag_window}",
        anchor_before=f"lag(anchor) {lag_window}",
    )
