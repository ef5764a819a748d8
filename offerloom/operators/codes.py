"""Dictionary encoding of categorical values as short, stable codes such as INCOME_B_002."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.functions.cleaning import category_label
from offerloom.functions.sql import (
    array_expr,
    typed_literal,
    with_columns,
    make_unique_names,
    literal,
    named,
    select_columns,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import window_clause, with_running_totals
from offerloom.operators.reshape import melt
from offerloom.runtime import materialize

# Columns with at most this many distinct values are encoded with a map literal instead of a join.
MAX_INLINE_VALUES = 200


def code_column(column: str) -> str:
    return f"{column}_code"


class CategoryEncoder:
    """Assigns a 1-based index to each column's distinct cleaned values, in code-point order."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        # Aggregate first so that each distinct raw value is cleaned once rather than once per row.
        raw_value_counts = (
            melt(table, [], dict(zip(columns, columns)))
            .groupBy("feature", "value")
            .count()
        )
        labels = (
            select_columns(
                raw_value_counts,
                "count",
                column_name="feature",
                column_value=category_label("value"),
            )
            .groupBy("column_name", "column_value")
            .agg(*named(uses="sum(count)"))
        )
        self._labels = SkewAwareLookup(labels, ["column_name", "column_value"], "uses")
        self._entries = with_columns(
            self._numbered(),
            lookup_code="format_string('%s_%03d', upper(left(column_name, 8)), number)",
        )

    def dictionary(self) -> DataFrame:
        return self._entries.select("column_name", "column_value", "lookup_code")

    def encode(self, table: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each encoded column."""
        inline_mappings = self._short_dictionaries()
        table = _with_inline_codes(table, inline_mappings) if inline_mappings else table
        for name in self.columns:
            if name not in inline_mappings:
                entries = self._entries.filter(f"column_name = {literal(name)}")
                lookup = SkewAwareLookup(
                    entries.select("column_value", "lookup_code", "uses"),
                    ["column_value"],
                    "uses",
                )
                encoded = lookup.attach(
                    with_columns(table, column_value=category_label(name))
                )
                table = select_columns(
                    encoded, *table.columns, **{code_column(name): "lookup_code"}
                )
        return table

    def _numbered(self) -> DataFrame:
        labels = self._labels.table
        if self._labels.is_small:
            return with_columns(
                labels,
                number=f"row_number() {window_clause(['column_name'], 'column_value')}",
            )
        bucketed = with_columns(
            labels.repartitionByRange("column_name", "column_value"),
            bucket="spark_partition_id()",
        )
        return with_running_totals(
            materialize(bucketed), ["column_name"], "column_value", {"number": "1"}
        )

    def _short_dictionaries(self) -> dict[str, dict[str, str]]:
        """Collect the complete value-to-code mapping of each low-cardinality column."""
        mappings: dict[str, dict[str, str]] = {name: {} for name in self.columns}
        rows = self._entries.filter(f"number <= {MAX_INLINE_VALUES + 1}").collect()
        # Map literal lookups are linear scans, so put the most frequent values first.
        for row in sorted(rows, key=lambda row: (-row.uses, row.number)):
            mappings[row.column_name][row.column_value] = row.lookup_code
        return {
            name: entries
            for name, entries in mappings.items()
            if len(entries) <= MAX_INLINE_VALUES
        }


def _with_inline_codes(
    table: DataFrame, mappings: dict[str, dict[str, str]]
) -> DataFrame:
    """Encode columns with map literals. Most values are already clean, so cleaning runs only on a lookup miss.

    Columns are zipped with their maps because one expression per column generates code too large to run efficiently.
    """
    [packed_col] = make_unique_names(["codes"], table.columns)
    maps_expr = typed_literal(list(mappings.values()), "array<map<string, string>>")
    lookup_expr = f"coalesce(try_element_at(entries, text), try_element_at(entries, {category_label('text')}))"
    values_expr = array_expr(f"string({name})" for name in mappings)
    encoded = with_columns(
        table,
        {
            packed_col: f"zip_with({values_expr}, {maps_expr}, (text, entries) -> {lookup_expr})"
        },
    )
    return with_columns(
        encoded,
        {code_column(name): f"{packed_col}[{i}]" for i, name in enumerate(mappings)},
    ).drop(packed_col)
