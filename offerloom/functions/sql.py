"""Helpers for quoting identifiers and literals and building columns from SQL expression strings."""

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,;:|/=%()+-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(
    requested_names: Iterable[str], used_names: Iterable[str]
) -> list[str]:
    """Append underscores to the requested column names as needed to avoid case-insensitive collisions."""
    used_names, names = {name.lower() for name in used_names}, []
    for name in requested_names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def literal(value: str | float | bool | None) -> str:
    """Build a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection from data values."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def constant_array(values: Iterable) -> str:
    return array_expr(map(literal, values))


def struct_of(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def typed_literal(value: Sequence | Mapping, data_type: str) -> str:
    """Build a nested constant of the given type. The parser and optimiser see a single literal regardless of size."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into the given rows; unlike ``unpivot``, this preserves partitioning."""
    return f"inline({array_expr(map(struct_of, rows))})"


def in_list(value: str, options: Iterable) -> str:
    literals = ", ".join(map(literal, options))
    return f"({value} IN ({literals}))" if literals else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def map_value(value: str, table: Mapping) -> str:
    """Look up a value in a small literal map; return null if the key is not found."""
    entries = ", ".join(
        f"{literal(key)}, {literal(result)}" for key, result in table.items()
    )
    return (
        f"try_element_at(map({entries}), {value})" if table else "CAST(NULL AS STRING)"
    )


def named(
    expressions: Mapping[str, str] | None = None, /, **extra_exprs: str
) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from names and SQL expressions."""
    return [
        F.expr(f"{expr} AS {quoted(name)}")
        for name, expr in {**(expressions or {}), **extra_exprs}.items()
    ]


def with_columns(
    table: DataFrame,
    expressions: Mapping[str, str] | None = None,
    /,
    **extra_exprs: str,
) -> DataFrame:
    """Add or replace columns; expressions can only reference the original columns of ``table``."""
    return table.withColumns(
        {
            name: F.expr(expr)
            for name, expr in {**(expressions or {}), **extra_exprs}.items()
        }
    )


def select_columns(table: DataFrame, /, *names: str, **expressions: str) -> DataFrame:
    """Select the named columns, followed by the computed ones."""
    return table.selectExpr(
        *map(quoted, names),
        *(f"{expr} AS {quoted(name)}" for name, expr in expressions.items()),
    )


def typed_nulls(column_types: Mapping[str, str]) -> dict[str, str]:
    """Map each column name to a null expression cast to its type."""
    return {
        name: f"CAST(NULL AS {data_type})" for name, data_type in column_types.items()
    }


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame to select constants from."""
    return spark.range(1, numPartitions=1)


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return select_columns(
        create_single_row_df(spark), **typed_nulls(column_types)
    ).filter("false")
