"""End-to-end job tests covering the CLI, chained jobs, failure recovery and missing inputs."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from offerloom import MissingColumnError, MissingTableError, Settings
from offerloom.cli import main
from offerloom.jobs import (
    hybrid,
    input_check,
    late_transactions,
    learned,
    multi_dataset,
)
from offerloom.operators.model_comparison import LEARNED_MODELS
from offerloom.sources import schemas
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.table_folder import TableFolder
from tests import made_up_bank
from tests.sql_checks import SqlResults, assert_same_rows

KEY = ["customer_id", "product_code"]


def _run_cli(job: str, **options) -> None:
    main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ),
        ]
    )


def _files(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _save_inputs_without(tmp_path, *excluded: str) -> str:
    tables = {
        name: rows
        for name, rows in made_up_bank.generate_tables().items()
        if name not in excluded
    }
    return made_up_bank.save(tables, tmp_path / "in")


def test_input_check_reports_missing_input(spark, tmp_path):
    empty_tables = {
        name: [] for name in input_check.CHECKED_INPUTS if name != schemas.CLICKS
    }
    findings = input_check.raw_input_check_job(
        spark, made_up_bank.save(empty_tables, tmp_path)
    ).where("status != 'PASS'")
    assert {(row.subject, row.status) for row in findings.collect()} == {
        (schemas.CLICKS, "MISSING"),
        ("all", "WARN"),
    }


def test_baseline_fails_before_writing_when_input_is_missing(
    spark, tmp_path, out, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        _run_cli(
            "score-baseline",
            input_dir=_save_inputs_without(tmp_path, schemas.LOGINS),
            output_dir=out.path,
        )
    assert (
        exc_info.value.code == 1
        and "digital_login" in capsys.readouterr().err
        and not Path(out.path).exists()
    )


def test_invalid_setting_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        _run_cli(
            "score-cluster-first",
            input_dir="in",
            output_dir="out",
            outlier_method="trim",
        )
    assert "outlier_method must be one of" in capsys.readouterr().err


def test_downstream_jobs_raise_on_missing_tables_or_columns(spark, bank, out, tmp_path):
    with pytest.raises(MissingTableError, match="customer_features"):
        hybrid.run(out, out)
    with pytest.raises(MissingTableError, match="hybrid_scores"):
        learned.run(out, bank, out)
    out.write("hybrid_scores", spark.range(1).toDF("customer_id"))
    with pytest.raises(MissingColumnError, match="month_period"):
        learned.run(out, bank, out)


@pytest.fixture(scope="module")
def cluster_run(spark, bank_dir, tmp_path_factory) -> TableFolder:
    run_dir = tmp_path_factory.mktemp("runs") / "june"
    _run_cli(
        "score-cluster-first",
        input_dir=bank_dir,
        output_dir=run_dir,
        clusters=3,
        neighbors=10,
        reference_limit=25,
    )
    return TableFolder(spark, str(run_dir))


def test_postprocessing_does_not_modify_saved_run(spark, cluster_run, bank_dir, out):
    mtimes_before = _files(cluster_run.path)
    _run_cli(
        "postprocess-run",
        from_dir=cluster_run.path,
        input_dir=bank_dir,
        output_dir=out.path,
        outlier_method="none",
    )
    assert _files(cluster_run.path) == mtimes_before
    assert out.read("run_summary").first()[1:4:2] == (3, 0)
    assert_same_rows(
        out.read("defining_features").toArrow(),
        cluster_run.read("defining_features").toArrow(),
    )


def test_cluster_report_skips_incomplete_runs(cluster_run, out):
    for table in ("cluster_profiles", "top_defining_features"):
        out.subfolder("no_offers").write(table, cluster_run.read(table))
    main(["report-clusters", "--output-dir", out.path, "--runs", "absent", "no_offers"])
    summary = out.subfolder("no_offers").read("cluster_summary").toPandas()
    assert set(summary.top_offer) == {
        "NA"
    } and summary.customer_share.sum() == pytest.approx(1)
    assert not Path(out.path, "absent").exists()


def test_run_can_be_exported_as_csv(cluster_run, tmp_path):
    tables = ("offers", "feature_matrix")
    main(
        [
            "export-csv",
            "--from-dir",
            cluster_run.path,
            "--output-dir",
            str(tmp_path),
            "--tables",
            *tables,
        ]
    )
    for table in tables:
        exported = pd.concat(map(pd.read_csv, (tmp_path / table).glob("*.csv")))
        assert (len(exported), list(exported)) == (
            cluster_run.read(table).count(),
            cluster_run.read(table).columns,
        )


def test_large_registry_without_successful_runs_clears_stale_summary(
    spark, tmp_path, out
):
    tables = made_up_bank.generate_tables()
    tables[schemas.REGISTRY] += [{"dataset": f"branch {i}"} for i in range(1_001)]
    summary_folder = out.subfolder("summary")
    summary_folder.write("hit_rates", spark.range(3))
    incomplete_dir = made_up_bank.save(
        tables | {schemas.CONVERSIONS: []}, tmp_path / "incomplete"
    )
    status_counts = (
        multi_dataset.multi_dataset_run_job(spark, incomplete_dir, out.path)
        .groupBy("status")
        .count()
    )
    assert (
        status_counts.collect() == [("skipped_missing_data", 1_005)]
        and summary_folder.read("hit_rates").isEmpty()
    )


def test_feature_store_applies_corrections_and_recovers_from_failure(
    spark, out, tmp_path, monkeypatch
):
    def merge_and_compare(name: str, transactions: list[dict]) -> None:
        input_dir = made_up_bank.save(
            {schemas.TRANSACTIONS: transactions}, tmp_path / name
        )
        _run_cli("merge-late", input_dir=input_dir, output_dir=out.path)
        assert_same_rows(
            store.read().toArrow(), SqlResults(input_dir).result("txn_product_features")
        )

    store = late_transactions.FeatureStore(out)
    transactions = made_up_bank.generate_tables()[schemas.TRANSACTIONS]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        merge_and_compare("stopped", transactions)
    assert store.table.last_label() == "on-time"
    merge_and_compare("resumed", transactions)

    mtimes_before = _files(store.table.path)
    merge_and_compare("reordered", transactions[::-1])
    assert _files(store.table.path) == mtimes_before

    corrected = [
        row | {"txn_amount": "1"} if row["customer_id"] == 3 else row
        for row in transactions
    ]
    month_end = datetime(2026, 6, 30)
    on_time_txn = {
        "customer_id": 7_000,
        "month_period": "2026-06",
        "product_linked": "PL",
        "loaded_at": month_end,
    }
    merge_and_compare(
        "corrected",
        [row for row in corrected if row["customer_id"] != 4] + [on_time_txn],
    )
    last_write_df = spark.read.parquet(str(max(Path(store.table.path).iterdir())))
    assert {row.customer_id for row in last_write_df.collect()} == {3, 4, 7_000}


def test_blend_weights_are_normalized_or_fall_back_to_defaults():
    assert Settings(knn_weight=3, cluster_weight=1).blend_weights == (0.75, 0.25)
    assert Settings(knn_weight=0, cluster_weight=0).blend_weights == (0.7, 0.3)
