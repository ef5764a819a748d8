"""Test monthly feature drift, dataset acceptance and model transfer between datasets."""

import math

import numpy as np
import pytest

from offerloom import NotEnoughDataError
from offerloom.cli import main
from offerloom.jobs import feature_drift, model_transfer
from offerloom.operators.drift import DriftProfile
from offerloom.presets import SIGNALS
from offerloom.sources.schemas import PROPENSITY


def test_drift_metrics_match_hand_computed_values(spark):
    rows = [
        ("a", 1.0, None, "x"),
        ("a", 2.0, None, "y"),
        ("b", 2.0, 5.0, "x"),
        ("b", 3.0, None, "x"),
    ]
    df = spark.createDataFrame(
        rows, "month_period string, moved double, new double, text string"
    )
    drift = DriftProfile(df, ["moved", "new"], ["text"], {"a": 2, "b": 2})
    empty_bin_psi = 0.4999 * math.log(5_000)
    doubled_bin_psi = 0.5 * math.log(2)
    assert {row.feature: row[3:] for row in drift.report(5).collect()} == {
        "moved": (pytest.approx(2 * empty_bin_psi), 0.5, 0, 0, "WARN"),
        "new": (pytest.approx(empty_bin_psi + doubled_bin_psi), None, 0.5, 1, "PASS"),
        "text": (pytest.approx(empty_bin_psi + doubled_bin_psi), None, 0, 0, "PASS"),
    }
    assert sorted(drift.edges().collect()) == [
        ("moved", k, 1 + (k > 5)) for k in range(1, 10)
    ]
    assert sorted(drift.bin_counts("b").filter("feature = 'moved'").collect()) == [
        ("moved", "5", 1),
        ("moved", "9", 1),
    ]


def test_drift_job_compares_selected_months_with_given_baseline(bank, out):
    report = feature_drift.run(
        bank, out, "2026-06", ["2026-04"], warning_level=99
    ).collect()
    assert {(row.month_period, row.baseline_month, row.status) for row in report} == {
        ("2026-04", "2026-06", "PASS")
    }
    assert len(report) == 36
    saved_tables = [
        out.subfolder(month).names() for month in ("2026-04", "2026-05", "2026-06")
    ]
    assert saved_tables == [["bin_counts", "drift_report"], [], ["bin_counts", "edges"]]
    with pytest.raises(NotEnoughDataError, match="2025-01"):
        feature_drift.run(bank, out, "2025-01")


def test_apply_transfer_tolerates_missing_conversions_and_models(bank, out):
    model_transfer.fit(
        model_transfer.build_labelled_signals(bank).filter("dataset != 'coastal'"), out
    )
    models = {
        row.dataset: (row.fitted_on, row.problem is None)
        for row in out.read(model_transfer.MODELS_TABLE).collect()
    }
    assert models == {"pilot": (["upland"], True), "upland": ([], False)}

    dir_args = [
        "--input-dir",
        bank.folder,
        "--model-dir",
        out.path,
        "--output-dir",
        out.path,
    ]
    no_conversions_args = ["--input", f"product_conversions={out.path}/absent"]
    main(
        [
            "apply-transfer",
            *dir_args,
            *no_conversions_args,
            "--feature-month",
            "2026-05",
        ]
    )
    assert {row.dataset for row in out.read("offers").collect()} == {"pilot"}
    statuses = dict(out.read("hit_rates").select("dataset", "status").collect())
    assert statuses == {
        "upland": "no_model",
        "coastal": "no_model",
        "pilot": "no_conversions",
    }
