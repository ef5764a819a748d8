"""Exact distinct counts of categorical columns, computed in the same aggregation as the other metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.functions.arithmetic import total
from offerloom.functions.sql import array_expr, constant_array, with_columns, named
from offerloom.operators.reshape import melt

# Use bitmaps when the combined cardinality of the columns is within this limit.
MAX_BITMAP_CARDINALITY = 256
_WORD_BITS = 64


class DistinctCounter:
    """Counts distinct values of low-cardinality columns using bitmaps.

    ``count(DISTINCT ...)`` duplicates every row once per counted column and shuffles twice. Assigning each value a
    bit and aggregating with ``bit_or`` avoids both costs. One pass over the counted columns collects their values;
    if there are too many, the counts fall back to ``count(DISTINCT ...)``."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        values = melt(table, [], dict(zip(columns, columns))).filter(
            "value IS NOT NULL"
        )
        value_counts = values.groupBy("feature", "value").agg(
            *named(rarity="-count(*)")
        )
        # Lookups are linear scans, so put the most frequent values first.
        rows = value_counts.orderBy("rarity", "value").take(MAX_BITMAP_CARDINALITY + 1)
        use_bitmap = len(rows) <= MAX_BITMAP_CARDINALITY
        self._values = {
            name: [row.value for row in rows if row.feature == name]
            for name in columns
            if use_bitmap
        }

    def _words(self, column: str) -> dict[str, list[str]]:
        values = self._values[column]
        return {
            f"{column}_bits_{start}": values[start : start + _WORD_BITS]
            for start in range(0, len(values), _WORD_BITS)
        }

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the bitmap columns that ``count`` aggregates."""
        bitmap_exprs = {}
        for column in self._values:
            for word_column, values in self._words(column).items():
                bit_masks = array_expr(
                    ["0L", *(f"shiftleft(1L, {index})" for index in range(len(values)))]
                )
                bitmap_exprs[word_column] = (
                    f"{bit_masks}[coalesce(array_position({constant_array(values)}, {column}), 0)]"
                )
        return with_columns(df, bitmap_exprs)

    def count(self, column: str, filter_clause: str = "") -> str:
        """Return a SQL aggregate counting a column's distinct non-null values, with an optional FILTER clause."""
        if column not in self._values:
            return f"count(DISTINCT {column}) {filter_clause}"
        return f"bigint({total(f'coalesce(bit_count(bit_or({word_column}) {filter_clause}), 0)' for word_column in self._words(column))})"
