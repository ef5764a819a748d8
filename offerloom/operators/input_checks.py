"""Data quality checks on the raw scoring inputs: table size, referential integrity and value ranges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import COUNT_COLUMNS, PROPENSITY_COLUMNS
from offerloom.functions.arithmetic import indicator
from offerloom.functions.sql import (
    array_expr,
    literal,
    named,
    create_single_row_df,
    select_columns,
    struct_of,
)
from offerloom.operators.reshape import union_all


def _check_result_expr(
    check_name: str, subject: str, value: str, status: str = "string(NULL)"
) -> str:
    labels = {"check_name": literal(check_name), "subject": literal(subject)}
    return struct_of(labels | {"check_value": f"double({value})", "status": status})


def _zero_check_expr(check_name: str, subject: str, count: str) -> str:
    return _check_result_expr(
        check_name, subject, count, f"if({count} = 0, 'PASS', 'WARN')"
    )


def _run_checks(df: DataFrame, check_exprs: list[str]) -> DataFrame:
    return df.agg(*named(findings=array_expr(check_exprs))).selectExpr(
        "inline(findings)"
    )


def check_table_size(name: str, df: DataFrame, column_count: int) -> DataFrame:
    return _run_checks(
        df,
        [
            _check_result_expr("rows", name, "count(*)"),
            _check_result_expr("columns", name, str(column_count)),
        ],
    )


def report_missing_table(spark: SparkSession, name: str) -> DataFrame:
    return _run_checks(
        create_single_row_df(spark),
        [
            _check_result_expr(check_name, name, "NULL", "'MISSING'")
            for check_name in ("rows", "columns")
        ],
    )


def check_referential_integrity(
    known_customers: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's distinct customers and those missing from ``known_customers``, in a single shuffle."""
    table_bits = {name: 2 << index for index, name in enumerate(tables)}
    tagged_dfs = [
        select_columns(tables[name], "customer_id", seen=str(bit))
        for name, bit in table_bits.items()
    ]
    combined = union_all(
        [select_columns(known_customers, "customer_id", seen="1"), *tagged_dfs]
    )
    customers = (
        combined.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*named(seen="bit_or(seen)"))
    )
    check_exprs = []
    for name, bit in table_bits.items():
        check_exprs.append(
            _check_result_expr(
                "unique_customers", name, f"count_if((seen & {bit}) > 0)"
            )
        )
        check_exprs.append(
            _zero_check_expr(
                "orphan_customers", name, f"count_if((seen & {bit + 1}) = {bit})"
            )
        )
    return _run_checks(customers, check_exprs)


def check_holding_rates(holdings: DataFrame) -> DataFrame:
    """Report the share of raw rows with a positive count for each product."""
    rates = {
        code: f"avg({indicator(f'nanvl({column}, NULL) > 0')})"
        for code, column in COUNT_COLUMNS.items()
    }
    return _run_checks(
        holdings,
        [
            _check_result_expr("holding_rate", code, rate)
            for code, rate in rates.items()
        ],
    )


def check_propensity_ranges(propensity: DataFrame) -> DataFrame:
    """Report each product's minimum and maximum propensity and the number of values outside [0, 1]."""
    check_exprs = []
    for code, column in PROPENSITY_COLUMNS.items():
        value = f"nanvl({column}, NULL)"
        check_exprs.append(_check_result_expr("propensity_min", code, f"min({value})"))
        check_exprs.append(_check_result_expr("propensity_max", code, f"max({value})"))
        check_exprs.append(
            _zero_check_expr(
                "propensity_outside", code, f"count_if({value} NOT BETWEEN 0 AND 1)"
            )
        )
    return _run_checks(propensity, check_exprs)


def with_readiness(check_results: DataFrame) -> DataFrame:
    """Append an overall readiness result that passes only if there are no warnings and no missing tables.

    The number of check results is fixed, so they are collected into one array to avoid computing them twice.
    """
    issue_count = (
        "count_if(status = 'WARN' OR (status = 'MISSING' AND check_name = 'rows'))"
    )
    results_expr = f"array_append(collect_list(struct(*)), {_zero_check_expr('readiness', 'all', issue_count)})"
    return check_results.agg(*named(findings=results_expr)).selectExpr(
        "inline(findings)"
    )
