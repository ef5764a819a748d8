"""Check each dataset for the expected relationships between customer profile, behaviour and holdings.

A dataset that violates them was probably delivered incorrectly, and its results should not be compared with those of
other datasets. Failed checks do not fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import FLAG_COLUMNS, PRODUCTS
from offerloom.errors import InputError
from offerloom.functions.sql import (
    constant_array,
    with_columns,
    case_when,
    literal,
    named,
    in_list,
    select_columns,
    inline_rows,
)
from offerloom.operators import datasets, profiles
from offerloom.operators.correlation import compute_spearman
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.plans import lookalikes
from offerloom.runtime import materialize
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import DEMOGRAPHICS, REGISTRY
from offerloom.sources.table_folder import TableFolder

# Differences between holding rates that are expected to be positive.
HOLDING_MARGINS = {
    "savings_lead": f"has_sa - greatest({', '.join(flag for flag in FLAG_COLUMNS.values() if flag != 'has_sa')})",
    "card_lead": "has_cc - has_hl",
}
# Expected sign of the Spearman rank correlation for each pair of snapshot columns.
EXPECTED_CORRELATION_SIGNS = {
    ("monthly_income_proxy", "has_mf"): 1,
    ("monthly_income_proxy", "has_cc"): 1,
    ("age", "has_rd"): 1,
    ("digital_login_count_30d", "has_cc"): 1,
    ("digital_login_count_30d", "has_pl"): 1,
    ("txn_total_txn_count", "txn_total_debit_amount"): 1,
    ("txn_total_txn_count", "txn_average_ticket_size"): 1,
    ("age", "has_cc"): -1,
    ("age", "has_pl"): -1,
    ("digital_days_since_last_login", "digital_login_count_30d"): -1,
}
RULE_KEY = ["dataset", "rule_name"]
TABLE_KEYS = {"rule_results": RULE_KEY, "holding_rates": ["dataset", "product_code"]}


def rule_results(registry: DataFrame, customers: DataFrame) -> DataFrame:
    """Evaluate every rule for every registered dataset, using the materialized snapshots of the non-empty datasets."""
    rates = customers.groupBy("dataset").agg(
        *named(
            {flag: f"avg({flag})" for flag in FLAG_COLUMNS.values()}, size="count(*)"
        )
    )
    margins = inline_rows(
        {"rule_name": literal(name), "size": "size", "value": margin}
        for name, margin in HOLDING_MARGINS.items()
    )
    pairs = inline_rows(
        {
            "rule_name": literal(f"{x}~{y}"),
            "x": f"round(double({x}), 6)",
            "y": f"round(double({y}), 6)",
        }
        for x, y in EXPECTED_CORRELATION_SIGNS
    )
    metrics = rates.selectExpr("dataset", margins).union(
        compute_spearman(customers.selectExpr("dataset", pairs), RULE_KEY)
    )

    signs = dict.fromkeys(HOLDING_MARGINS, 1) | {
        f"{x}~{y}": sign for (x, y), sign in EXPECTED_CORRELATION_SIGNS.items()
    }
    rules = inline_rows(
        {"rule_name": literal(name), "sign": str(sign)} for name, sign in signs.items()
    )
    results = registry.selectExpr("dataset", rules).join(metrics, RULE_KEY, "left")
    results = with_columns(
        results, customers="coalesce(size, 0)", rule_value="round(value, 9)"
    )
    status = case_when(
        [("rule_value IS NULL", "'NO_DATA'"), ("rule_value * sign > 0", "'PASS'")],
        "'WARN'",
    )
    return select_columns(results, *RULE_KEY, "customers", "rule_value", status=status)


def stored(out: TableFolder, name: str) -> KeyedTable:
    """Return the named output table, which holds the latest results for every dataset checked in any run so far."""
    return KeyedTable(out.spark, out.path_of(name), TABLE_KEYS[name])


def run(
    inputs: Inputs, out: TableFolder, dataset_names: Sequence[str] | None = None
) -> DataFrame:
    """Check the given datasets (default: all registered), upsert the output tables, and return the rule results."""
    registry = inputs.open(REGISTRY, *lookalikes.SNAPSHOT_INPUTS).table(REGISTRY)
    if dataset_names:
        registry = registry.filter(in_list("dataset", dataset_names))
        if unregistered := set(dataset_names) - {
            row.dataset for row in registry.collect()
        }:
            raise InputError(f"not registered: {', '.join(sorted(unregistered))}")
    holdings = SkewAwareLookup(registry.select("dataset"), ["dataset"]).restrict(
        lookalikes.holdings(inputs)
    )
    customers = materialize(
        lookalikes.load_customer_tables(inputs).snapshot_per("dataset", holdings)
    )
    results = materialize(rule_results(registry, customers))

    metadata = datasets.dataset_metadata(
        registry, inputs.optional(DEMOGRAPHICS, ["customer_id"])
    )
    products = select_columns(
        registry, "dataset", product_code=f"explode({constant_array(PRODUCTS)})"
    )
    rates = profiles.holding_rates(customers, "dataset").drop("product_name")
    tables = {
        "rule_results": results.join(metadata, "dataset"),
        "holding_rates": products.join(
            rates, TABLE_KEYS["holding_rates"], "left"
        ).fillna(0, "customer_count"),
    }
    for name, table in tables.items():
        stored(out, name).upsert(table, ", ".join(dataset_names or ["all"]))
    return results


def dataset_acceptance_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the signs of two holding-rate margins and ten rank correlations for each registered dataset."""
    return run(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "dataset-acceptance")
    )
