"""Test historical snapshots, the walk-forward backtest and segment migration against SQL on point-in-time inputs."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from offerloom.cli import main
from offerloom.jobs import history, segment_migration, walk_forward
from offerloom.sources import schemas
from tests import brute_force, made_up_bank
from tests.sql_checks import SqlResults


def _parse_month(row: dict) -> int:
    if row.get("snap_year") == 2026:
        return row["snap_month"]
    match = re.fullmatch(
        r"2026-(0\d)(-\d\d)?", str(row.get("month_period") or row.get("date_of_login"))
    )
    return int(match[1]) if match else 0


def _files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture(scope="module")
def as_of(tmp_path_factory) -> dict[int, SqlResults]:
    """Return SQL results for the bank data as of each month end, using only that month's propensities."""
    results = {}
    for month in made_up_bank.MONTHS:
        tables = {
            name: [row for row in rows if _parse_month(row) <= month]
            for name, rows in made_up_bank.generate_tables().items()
        }
        tables[schemas.PROPENSITY] = [
            row for row in tables[schemas.PROPENSITY] if _parse_month(row) == month
        ]
        results[month] = SqlResults(
            made_up_bank.save(tables, tmp_path_factory.mktemp("month"))
        )
    return results


def _vectorize_with_reference(
    reference_sql: SqlResults, customers: pd.DataFrame
) -> pd.DataFrame:
    reference = brute_force.snapshot(reference_sql)
    vectors = {}
    for feature in (
        reference_sql.result("feature_selection")
        .to_pandas()
        .query("is_selected")
        .itertuples()
    ):
        name, scale = feature.column_name, feature.group_weight**0.5
        if feature.feature_group == "customer_categorical_profile":
            for category in set(reference[name].fillna("Missing")):
                vectors[f"{name}={category}"] = (
                    customers[name].fillna("Missing") == category
                ) * scale
        elif feature.feature_group == "product_holdings":
            vectors[name] = customers[name] * scale
        else:
            baseline, current = (
                df[name].fillna(reference[name].median())
                for df in (reference, customers)
            )
            q1, q3 = baseline.quantile([0.25, 0.75])
            baseline, current = (
                values.clip(2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
                for values in (baseline, current)
            )
            vectors[name] = ((current - baseline.mean()) / baseline.std(ddof=0)).fillna(
                0
            ) * scale
    return pd.DataFrame(vectors)


def test_apply_segments_fails_without_model(spark, bank_dir, out, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "apply-segments",
                "--input-dir",
                bank_dir,
                "--model-dir",
                out.path,
                "--output-dir",
                out.path,
            ]
        )
    assert "segment_model is missing" in capsys.readouterr().err


@pytest.mark.parametrize("months", [0, 1])
def test_backtest_and_migration_are_empty_with_insufficient_history(
    spark, tmp_path, months
):
    holdings = [
        {"row_no": 1, "customer_id": 1, "snap_year": 2026, "snap_month": 6}
    ] * months
    input_dir = made_up_bank.save({schemas.HOLDINGS: holdings}, tmp_path)
    assert history.snapshot_history(spark, input_dir).count() == months
    assert walk_forward.walk_forward_backtest_job(spark, input_dir).isEmpty()
    assert segment_migration.segment_migration_job(spark, input_dir).isEmpty()
