"""Tests for inputs whose schema differs from the declared schema or varies across files. All data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerloom import MissingColumnError
from offerloom.sources.conform import find_ambiguous_headers
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import DEMOGRAPHICS, HOLDINGS, LEDGER, SCHEMAS

JUNE = {"month_period": "2026-06"}


def _write_input_files(
    input_dir: Path, table_name: str, rows_by_file: dict[str, dict]
) -> None:
    """Write a single-row Parquet file for each entry in ``rows_by_file``."""
    for file_name, row in rows_by_file.items():
        path = input_dir / f"{table_name}.parquet" / f"{file_name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({column: [value] for column, value in row.items()}), path
        )


def _read(
    spark, input_dir: Path, table_name: str, rows_by_file: dict[str, dict]
) -> dict[str, list]:
    _write_input_files(input_dir, table_name, rows_by_file)
    return (
        Inputs(spark, str(input_dir))
        .as_delivered(table_name, ())
        .orderBy("row_no")
        .toArrow()
        .to_pydict()
    )


def test_unused_aliases_are_preserved_as_custom_columns(spark, tmp_path):
    custom_columns = {
        "state": "active",
        "year": 1999,
        "date": 3.5,
        "State name": "second",
        "CustID": "old-7",
    }
    actual = _read(
        spark,
        tmp_path,
        DEMOGRAPHICS,
        {"a": {**custom_columns, "customer_id": 7, **JUNE, "state_name": "North"}},
    )
    expected = {
        "row_no": 0,
        "customer_id": 7,
        **JUNE,
        "state_name": "North",
        **custom_columns,
    }
    assert actual == {name: [value] for name, value in expected.items()}


def test_mapped_source_columns_are_not_duplicated(spark, tmp_path):
    actual = _read(
        spark,
        tmp_path,
        LEDGER,
        {"a": {"CustID": 7, "Year": 2026, "Month": 6, "Count": 3, "Date": "x"}},
    )
    assert actual == dict(
        row_no=[0],
        customer_id=[7],
        month_period=["2026-06"],
        total_txn_count=[3],
        Date=["x"],
    )


def test_supports_columns_added_or_dropped_across_files(spark, tmp_path):
    files = {
        "a": {"age": 30.0},
        "b": {"age": 31.0, "Tenure": 2},
        "c": {"tenure": 3, "gender": "woman"},
    }
    actual = _read(
        spark,
        tmp_path,
        DEMOGRAPHICS,
        {file: {"customer_id": 1, **row} for file, row in files.items()},
    )
    assert (actual["age"], actual["gender"], actual["Tenure"]) == (
        [30, 31, None],
        [None, None, "woman"],
        [None, 2, 3],
    )


def test_column_aliases_are_resolved_per_file(spark, tmp_path):
    files = {
        "a [1] 100%": {"CustID": 1, "Year": 2026, "Month": 4, "Count": 10.0},
        "b": {"Customer ID": 2, "Date": "2026-05-31", "total_txn_count": 20.0},
        "c": {"customer_id": 3, **JUNE, "total_txn_count": 30.0, "Count": 0.5},
    }
    actual = _read(spark, tmp_path, LEDGER, files)
    assert (actual["customer_id"], actual["month_period"]) == (
        [1, 2, 3],
        ["2026-04", "2026-05", "2026-06"],
    )
    assert (actual["total_txn_count"], actual["Count"]) == (
        [10, 20, 30],
        [None, None, 0.5],
    )
    assert len(actual) == 5


def test_legacy_flags_and_new_counts_merge_into_one_column(spark, tmp_path):
    files = {"a": {"customer_id": 1, "PL": 1}, "b": {"customer_id": 2, "pl_count": 3.0}}
    assert _read(spark, tmp_path, HOLDINGS, files)["pl_count"] == [1, 3]


def test_supports_type_changes_and_preserves_partition_columns(spark, tmp_path):
    int32_one = pa.scalar(1, pa.int32())
    old_row = {
        "customer_id": int32_one,
        "age": int32_one,
        "visits": int32_one,
        "score": int32_one,
        "limit": int32_one,
        "branch": int32_one,
    }
    new_row = {
        "customer_id": "2",
        "age": 2.5,
        "visits": 2**40,
        "score": 0.5,
        "limit": "2.5",
        "branch": "7b",
    }
    files = {
        f"month_period=2026-0{month}/part": new_row if month > 3 else old_row
        for month in range(1, 6)
    }
    actual = _read(spark, tmp_path, DEMOGRAPHICS, files)
    assert actual["month_period"] == [f"2026-0{month}" for month in range(1, 6)]
    assert [actual[name][2:4] for name in old_row] == [
        [1, 2],
        [1, 2.5],
        [1, 2**40],
        [1, 0.5],
        [1, 2.5],
        ["1", "7b"],
    ]


def test_rejects_file_with_unrecognized_customer_id_column(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="some files .* lack customer_id"):
        _read(
            spark,
            tmp_path,
            DEMOGRAPHICS,
            {"a": {"customer_id": 1, **JUNE}, "b": {"Client": 2, **JUNE}},
        )


def test_accepts_file_with_all_null_customer_ids(spark, tmp_path):
    files = {
        "a": {"customer_id": 1, "x": 1},
        "b": {"customer_id": pa.scalar(None, pa.int64()), "x": 2},
    }
    assert _read(spark, tmp_path, DEMOGRAPHICS, files)["customer_id"] == [1, None]


def test_files_with_declared_schema_require_no_row_scan():
    assert not any(
        find_ambiguous_headers(list(schema), schema) for schema in SCHEMAS.values()
    )
