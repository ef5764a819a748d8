"""Conform input tables to their declared schemas by mapping headers and casting types."""

import re
from collections.abc import Collection, Iterator, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from offerloom.catalog import COUNT_COLUMNS
from offerloom.functions.arithmetic import indicator
from offerloom.functions.cleaning import (
    decimal_number,
    is_month,
    to_month_period,
    strip,
)
from offerloom.functions.sql import (
    with_columns,
    case_when,
    make_unique_names,
    literal,
    named,
    in_list,
    select_columns,
    quoted,
    inline_rows,
)
from offerloom.sources.parts import Part, positional_names
from offerloom.sources.schemas import ALIASES, ID_COLUMNS

# Upper-cased strings that represent a missing value in source data.
NULL_TOKENS = ("", "NA", "N/A", "#N/A", "<NA>", "NAN", "NONE", "NULL")
MAX_EXAMPLE_CHARS = 100


class ConformedTable(NamedTuple):
    """A conformed DataFrame (declared columns, then undeclared) and the declared columns missing from the input."""

    table: DataFrame
    absent_columns: set[str]


class _ColumnSource(NamedTuple):
    """The SQL expression for a declared column and the input columns it consumes."""

    expression: str
    columns: tuple[str, ...]


def snake_case(header: str) -> str:
    """Normalize a header and drop the derived-column tag '(sn)': 'Login count 30D (sn)' -> 'login_count_30d'."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower().replace("(sn)", "")).strip("_")


def conform(
    part: Part, schema: dict[str, str], all_parts: Sequence[Part]
) -> ConformedTable:
    """Conform one part of an input to the declared column names and types.

    Each column is resolved by name or alias, or else derived from other columns. Unmapped input columns are kept
    as undeclared columns, with a trailing underscore on a name collision. Values that cannot be cast and missing
    columns become null. An invalid identifier fails the query that reads it, since its row would otherwise be
    dropped or attributed to the wrong ID.
    """
    if part.table.dtypes == list(schema.items()):
        return ConformedTable(part.table, set())

    headers = _headers_by_position(part.table.columns)
    sources = {
        name: candidates[0]
        for name, candidates in _resolve_column_sources(headers, schema).items()
    }
    if "row_no" in schema and "row_no" not in sources:
        raw_df, sources["row_no"] = part.numbered(all_parts), _ColumnSource(
            "row_no", ()
        )
    else:
        raw_df = part.table.toDF(*headers)

    cast_exprs = {
        name: (
            _cast_identifier(expr, name)
            if _is_identifier(name, dtype)
            else _cast_to_type(expr, dtype)
        )
        for name, dtype in schema.items()
        for expr in [sources[name].expression if name in sources else "NULL"]
    }
    undeclared_columns = _find_undeclared_columns(headers, sources, schema)
    return ConformedTable(
        select_columns(raw_df, **cast_exprs, **undeclared_columns),
        set(schema) - set(sources),
    )


def profile_column_conformance(
    part: Part, schema: dict[str, str], required_columns: Collection[str]
) -> DataFrame:
    """Profile how ``conform`` maps and casts each column of a part, using a single aggregation.

    ``origin`` is one of declared, renamed, derived, own, numbered or absent. ``value_count`` counts values that are
    neither null nor a null token, and ``misfit_count`` counts those the declared type cannot represent.
    ``misfit_example`` is the lexicographically first invalid value. Invalid values fail a job if ``is_strict`` is true.
    """
    headers = _headers_by_position(part.table.columns)
    raw_df = part.table.toDF(*headers)
    raw_dtypes = dict(raw_df.dtypes)
    sources = {
        name: candidates[0]
        for name, candidates in _resolve_column_sources(headers, schema).items()
    }
    sources |= {
        name: _ColumnSource(column, (column,))
        for name, column in _find_undeclared_columns(headers, sources, schema).items()
    }

    agg_exprs, rows = {"row_count": "count(*)"}, []
    for index, name in enumerate(dict.fromkeys([*schema, *sources])):
        source = sources.get(name, _ColumnSource("NULL", ()))
        origin, string_exprs = _classify_origin(name, source, headers, schema), [
            f"string({column})" for column in source.columns
        ]
        has_value = " OR ".join(
            f"NOT {_is_missing(expr)}" for expr in string_exprs
        ) or literal(origin == "numbered")
        agg_exprs[f"values_{index}"] = f"count_if({has_value})"
        row = {
            "column_name": literal(name),
            "origin": literal(origin),
            "delivered_as": f"nullif({literal(' + '.join(map(headers.get, source.columns)))}, '')",
            "delivered_type": f"nullif({literal(' + '.join(map(raw_dtypes.get, source.columns)))}, '')",
            "is_required": literal(name in required_columns),
            "is_strict": literal(_is_identifier(name, schema.get(name))),
            "row_count": "row_count",
            "value_count": f"values_{index}",
            "misfit_count": "0L",
            "misfit_example": "string(NULL)",
        }
        if (
            string_exprs
            and name in schema
            and raw_dtypes.get(source.expression) != schema[name]
        ):
            is_invalid = (
                f"({has_value}) AND NOT {_is_castable(source.expression, schema[name])}"
            )
            example_expr = (
                f"left(concat_ws(' ', {', '.join(string_exprs)}), {MAX_EXAMPLE_CHARS})"
            )
            agg_exprs[f"misfits_{index}"] = f"count_if({is_invalid})"
            agg_exprs[f"example_{index}"] = (
                f"min(if({is_invalid}, {example_expr}, NULL))"
            )
            row |= {
                "misfit_count": f"misfits_{index}",
                "misfit_example": f"example_{index}",
            }
        rows.append(row)
    return raw_df.agg(*named(agg_exprs)).selectExpr(inline_rows(rows))


def find_ambiguous_headers(
    merged_headers: list[str], schema: dict[str, str]
) -> list[str]:
    """Return the headers in a merged multi-file schema whose mapping may differ between files.

    For example, ``State`` is a separate column in a file that also has ``state_name``, but a legacy alias for it
    otherwise. Likewise, any undeclared header may replace the customer ID column in some files.
    """
    headers = _headers_by_position(merged_headers)
    sources = _resolve_column_sources(headers, schema)
    unmapped = set(headers).difference(
        *(candidates[0].columns for candidates in sources.values())
    )
    candidate_columns = {
        name: {column for source in candidates for column in source.columns}
        for name, candidates in sources.items()
    }
    ambiguous = [
        columns
        for name, columns in candidate_columns.items()
        if columns & unmapped or unmapped and name == "customer_id"
    ]
    return [headers[column] for column in sorted(set().union(*ambiguous))]


def infer_numeric_columns(table: DataFrame, columns: list[str]) -> DataFrame:
    """Cast each of the given string columns to double if all of its values are numeric or missing."""
    if not columns:
        return table
    cast_exprs = {name: f"try_cast({quoted(name)} AS DOUBLE)" for name in columns}
    checks = {
        name: f"every({expr} IS NOT NULL OR {_is_missing(quoted(name))})"
        for name, expr in cast_exprs.items()
    }
    numeric_flags = table.agg(*named(checks)).first()
    return with_columns(
        table,
        {
            name: expr
            for (name, expr), is_numeric in zip(cast_exprs.items(), numeric_flags)
            if is_numeric
        },
    )


def _headers_by_position(headers: list[str]) -> dict[str, str]:
    return dict(zip(positional_names(len(headers)), headers))


def _resolve_column_sources(
    headers: dict[str, str], schema: dict[str, str]
) -> dict[str, list[_ColumnSource]]:
    """Return candidate sources for each declared column in priority order: name matches, then derived expressions."""
    columns_by_name: dict[str, list[str]] = {}
    for column in sorted(headers, key=lambda column: headers[column] not in schema):
        columns_by_name.setdefault(snake_case(headers[column]), []).append(column)

    sources = {
        name: [
            _ColumnSource(column, (column,))
            for column in _find_columns_by_name(columns_by_name, name)
        ]
        for name in schema
    }
    for date_expr, columns in _derive_month_dates(columns_by_name):
        derived_exprs = {
            "month_period": to_month_period(date_expr),
            "snap_year": f"year({date_expr})",
            "snap_month": f"month({date_expr})",
        }
        for name, expr in (derived_exprs | {"date_of_login": date_expr}).items():
            sources.get(name, []).append(_ColumnSource(expr, columns))
    for product_code, count_column in COUNT_COLUMNS.items():
        for flag_column in _find_columns_by_name(columns_by_name, product_code.lower()):
            sources.get(count_column, []).append(
                _ColumnSource(
                    indicator(f"{decimal_number(f'string({flag_column})')} >= 1"),
                    (flag_column,),
                )
            )
    return {name: candidates for name, candidates in sources.items() if candidates}


def _find_undeclared_columns(
    headers: dict[str, str], sources: dict[str, _ColumnSource], schema: dict[str, str]
) -> dict[str, str]:
    """Return the input columns not consumed by any declared column, keyed by unique output name."""
    unmapped = [
        column
        for column in headers
        if not any(column in source.columns for source in sources.values())
    ]
    return dict(zip(make_unique_names(map(headers.get, unmapped), schema), unmapped))


def _classify_origin(
    name: str, source: _ColumnSource, headers: dict[str, str], schema: dict[str, str]
) -> str:
    if not source.columns:
        return "numbered" if name == "row_no" else "absent"
    if name not in schema:
        return "own"
    if source.expression not in headers:
        return "derived"
    return "declared" if headers[source.expression] == name else "renamed"


def _find_columns_by_name(
    columns_by_name: dict[str, list[str]], name: str
) -> list[str]:
    aliases = dict.fromkeys([name, *map(snake_case, ALIASES.get(name, ()))])
    return [column for alias in aliases for column in columns_by_name.get(alias, ())]


def _derive_month_dates(
    columns_by_name: dict[str, list[str]],
) -> Iterator[_ColumnSource]:
    """Yield expressions for a date in each row's month, derived from its period, year and month, or date columns."""
    for period_column in _find_columns_by_name(columns_by_name, "month_period"):
        yield _ColumnSource(
            f"if({is_month(f'string({period_column})')}, try_cast(string({period_column}) AS DATE), NULL)",
            (period_column,),
        )
    for year_column, month_column in product(
        _find_columns_by_name(columns_by_name, "snap_year"),
        _find_columns_by_name(columns_by_name, "snap_month"),
    ):
        date_expr = f"try_cast(concat({_cast_to_type(year_column, 'int')}, '-', {_cast_to_type(month_column, 'int')}) AS DATE)"
        yield _ColumnSource(date_expr, (year_column, month_column))
    for date_column in _find_columns_by_name(columns_by_name, "date"):
        yield _ColumnSource(
            _cast_to_type(f"string({date_column})", "date"), (date_column,)
        )


def _is_missing(expr: str) -> str:
    return in_list(f"coalesce(upper({strip(expr)}), '')", NULL_TOKENS)


def _is_identifier(name: str, dtype: str | None) -> bool:
    return name in ID_COLUMNS and dtype == "bigint"


def _is_castable(expr: str, dtype: str) -> str:
    """Build a SQL predicate that checks whether a value casts to ``dtype`` without becoming null or losing a fraction."""
    if dtype in ("int", "bigint"):
        return f"coalesce({_cast_to_type(expr, dtype)} = try_cast({expr} AS DECIMAL(38, 18)), false)"
    return f"({_cast_to_type(expr, dtype)} IS NOT NULL)"


def _cast_identifier(expr: str, name: str) -> str:
    string_expr = f"string({expr})"
    decimal_expr = f"try_cast({string_expr} AS DECIMAL(38, 18))"
    bigint_expr = f"try_cast({decimal_expr} AS BIGINT)"
    error_message = f"'{name} ' || {string_expr} || ' is not a whole number; correct it or use the text-ids option'"
    return case_when(
        [
            (f"{bigint_expr} = {decimal_expr}", bigint_expr),
            (f"NOT {_is_missing(string_expr)}", f"raise_error({error_message})"),
        ]
    )


def _cast_to_type(expr: str, dtype: str) -> str:
    if dtype == "int":
        # Source exports often format integers as '3.0'.
        expr = f"try_cast({expr} AS DOUBLE)"
    elif dtype == "bigint":
        expr = f"try_cast({expr} AS DECIMAL(19, 0))"
    return f"try_cast({expr} AS {dtype})"
