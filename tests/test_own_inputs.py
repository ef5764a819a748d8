"""Test recommendations from undeclared custom columns and undated holdings files. All test data is synthetic."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerloom import Settings
from offerloom.cli import main
from offerloom.jobs import multi_dataset
from offerloom.sources import schemas
from offerloom.sources.inputs import Inputs

UNUSED_BY_DEFAULT = [
    "total_active_products",
    "mobile_no",
    "adviser_notes",
    "txn_most_common_mcc",
]
NEW_NAMES = {
    "age": "Tenure (yrs.) `x`",
    "risk_profile_score": "numbers",
    "monthly_income_proxy": "searches",
    "days_since_last_login": "HAS_PL",
    "campaign_exposure_count_90d": "value",
    "products_ignored_count_90d": "repeat_no",
    "gender": "cluster_id",
    "persona": "feature",
    "tier_map": "table",
}


def test_csv_column_is_inferred_as_numeric_when_all_values_are_numeric(
    spark, tmp_path, out
):
    (tmp_path / "product_holdings.csv").write_text("CustID,PL\n1,1\n2,0\n3,0\n")
    demographics_csv = (
        "CustID,Tenure,Branch,Phone\n1,2.5,7,555\n2,NA,7b,556\n3,9,7,557\n"
    )
    (tmp_path / "customer_demographics.csv").write_text(demographics_csv)
    main(
        [
            "score-own-columns",
            "--input-dir",
            str(tmp_path),
            "--output-dir",
            out.path,
            "--exclude",
            "phone",
        ]
    )
    features_df = (
        out.read("feature_index")
        .where("feature_group != 'product_holdings'")
        .orderBy("place")
    )
    assert [row.feature for row in features_df.collect()] == [
        "Tenure",
        "Branch=7",
        "Branch=7b",
    ]


def _write_inputs(input_dir, custom_columns: list[str]) -> str:
    """Write input CSVs for twelve customers. The first custom column is categorical and the rest are numeric."""
    input_dir.mkdir(parents=True)
    records = [
        f"{n},2026-06,{','.join(['ab'[n % 2], *[str(n * n)] * len(custom_columns[1:])])}"
        for n in range(12)
    ]
    lines_by_table = {
        schemas.DEMOGRAPHICS: [
            f"CustID,Month period,{','.join(custom_columns)}",
            *records,
        ],
        schemas.HOLDINGS: [
            "CustID,Month period,PL",
            *(f"{n},2026-06,{n % 2}" for n in range(12)),
        ],
        schemas.CONVERSIONS: ["CustID,Product", "2,PL"],
        **dict.fromkeys(
            (schemas.LEDGER, schemas.LOGINS), ["CustID,Month period", "1,2026-06"]
        ),
    }
    for name, lines in lines_by_table.items():
        (input_dir / f"{name}.csv").write_text("\n".join(lines))
    return str(input_dir)


@pytest.mark.parametrize("job", ["score-cluster-first", "score-similarity"])
def test_scoring_jobs_propagate_custom_columns_to_profiles_and_backtests(
    spark, tmp_path, out, job
):
    input_dir = _write_inputs(
        tmp_path / "in",
        ["Branch no.", "slot", "product_code", "PL", "members", "phone"],
    )
    main(
        [
            job,
            "--input-dir",
            input_dir,
            "--output-dir",
            out.path,
            "--charts",
            "--own-columns",
            "--exclude",
            "phone",
        ]
    )
    profiles = out.read("cluster_profiles").toPandas()
    assert set(profiles["top_Branch no."]) == {"a", "b"} and "avg_phone" not in profiles
    assert (profiles.avg_PL * profiles.customer_count).sum() == pytest.approx(
        sum(n * n for n in range(12))
    )
    assert out.read("hit_rates").first().evaluated_conversions == 1


def test_feature_columns_are_resolved_per_dataset(spark, tmp_path, out):
    _write_inputs(tmp_path / "in" / "north", ["branch", "tenure", "visits"])
    _write_inputs(tmp_path / "in" / "south", ["desk"])
    (tmp_path / "in" / "dataset_registry.csv").write_text("dataset\nnorth\nsouth\n")
    inputs = Inputs(spark, str(tmp_path / "in"), dataset_folders=True)
    result_df = multi_dataset.run(inputs, out, Settings(own_columns=True))
    assert dict(result_df.select("dataset", "feature_columns").collect()) == {
        "north": 10,
        "south": 8,
    }
