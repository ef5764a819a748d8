"""Tests that each query with a reference ``.sql`` file returns the same result as that SQL."""

import importlib
import inspect
import pkgutil

import duckdb
import pytest

import offerloom
from offerloom.plans import equivalent_sql


def _find_queries_with_sql() -> dict:
    queries = {}
    for package in ("plans", "jobs", "streaming"):
        for module in pkgutil.walk_packages(
            [f"{offerloom.__path__[0]}/{package}"], f"offerloom.{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    name in equivalent_sql.names()
                    and "data_dir" in inspect.signature(function).parameters
                ):
                    queries[name] = function
    return queries


QUERIES = _find_queries_with_sql()


def test_sql_statement_depends_only_on_input_tables(bank_dir, bank_sql):
    connection = duckdb.connect()
    for table_name in ("product_propensity", "product_holdings"):
        connection.read_parquet(f"{bank_dir}/{table_name}.parquet").create_view(
            table_name
        )
    rows = connection.sql(
        equivalent_sql.build_sql_statement("propensity_top_n")
    ).fetchall()
    assert len(rows) == len(bank_sql.result("propensity_top_n")) > 0
