"""Test column checks against hand-calculated and Arrow-based counts. All input rows are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerloom import MissingColumnError, MissingTableError
from offerloom.cli import main
from offerloom.jobs.column_check import column_check_job, check_columns
from offerloom.sources.conform import NULL_TOKENS
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import LEDGER, SCHEMAS


def _counts_by_column(rows) -> dict[tuple, tuple]:
    fields = (
        "origin",
        "row_count",
        "value_count",
        "misfit_count",
        "misfit_example",
        "status",
    )
    return {
        (row.column_name, row.delivered_as): tuple(row[name] for name in fields)
        for row in rows
    }


def test_reports_column_origins_and_cast_failures(spark, tmp_path, out):
    csv_lines = [
        "CustID,Year,Month,Count,mcc_diversity_count,Branch",
        '1,2026,6,"1,250",3.0,x',
        "2,2026,13,n/a,2.5,",
    ]
    (tmp_path / f"{LEDGER}.csv").write_text(
        "\n".join([*csv_lines, "C-3,,,4,many,NULL"])
    )
    main(["check-columns", "--input-dir", str(tmp_path), "--output-dir", out.path])
    actual = _counts_by_column(out.read("column_checks").collect())
    assert {key: counts for key, counts in actual.items() if counts[0] != "absent"} == {
        ("row_no", None): ("numbered", 3, 3, 0, None, "PASS"),
        ("customer_id", "CustID"): ("renamed", 3, 3, 1, "C-3", "FAIL"),
        ("month_period", "Year + Month"): ("derived", 3, 2, 1, "2026 13", "WARN"),
        ("total_txn_count", "Count"): ("renamed", 3, 2, 1, "1,250", "WARN"),
        ("mcc_diversity_count", "mcc_diversity_count"): (
            "declared",
            3,
            3,
            2,
            "2.5",
            "WARN",
        ),
        ("Branch", "Branch"): ("own", 3, 1, 0, None, "PASS"),
    }
    assert actual["p99_value", None] == ("absent", 3, 0, 0, None, "PASS")
    text_id_counts = _counts_by_column(
        check_columns(Inputs(spark, str(tmp_path), text_ids=True)).collect()
    )
    assert text_id_counts["customer_id", "CustID"] == ("renamed", 3, 3, 0, None, "PASS")


def test_diagnoses_input_rejected_for_missing_column(spark, tmp_path):
    (table_dir := tmp_path / f"{LEDGER}.parquet").mkdir()
    for index, id_column in enumerate(["customer_id", "Client", "customer_id"]):
        pq.write_table(
            pa.table({id_column: [1, None], "month_period": ["", None]}),
            table_dir / f"{index}.parquet",
        )
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(MissingColumnError):
        inputs.table(LEDGER)
    actual = _counts_by_column(check_columns(inputs).collect())
    assert actual["customer_id", "customer_id"] == ("declared", 4, 2, 0, None, "PASS")
    assert actual["customer_id", None] == ("absent", 2, 0, 0, None, "FAIL")
    assert actual["Client", "Client"] == ("own", 2, 1, 0, None, "PASS")
    assert actual["month_period", "month_period"] == ("declared", 6, 0, 0, None, "WARN")


def test_counts_match_source_files(spark, bank_dir):
    expected = {}
    for name in (
        name for name in SCHEMAS if Path(bank_dir, f"{name}.parquet").exists()
    ):
        for column, values in (
            pq.read_table(Path(bank_dir, f"{name}.parquet")).to_pydict().items()
        ):
            value_count = sum(
                value is not None and str(value).strip().upper() not in NULL_TOKENS
                for value in values
            )
            expected[name, column] = (len(values), value_count, 0)
    actual = column_check_job(spark, bank_dir).collect()
    assert {
        row[:2]: (row.row_count, row.value_count, row.misfit_count) for row in actual
    } == expected


def test_rejects_empty_input_directory(spark, tmp_path):
    with pytest.raises(MissingTableError):
        check_columns(Inputs(spark, str(tmp_path)))
