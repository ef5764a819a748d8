"""Tests for reading inputs, exporting CSV and storing keyed tables. All data is synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from offerloom import InputError, MissingColumnError, MissingTableError
from offerloom.cli import main
from offerloom.plans import lookalikes
from offerloom.sources import files, schemas
from offerloom.sources.csv_files import export_csv, read_export
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from tests.brute_force import parse_csv_records


def _make_inputs(
    spark, input_dir: Path, text_ids: bool = False, **csv_contents: str
) -> Inputs:
    for name, csv_text in csv_contents.items():
        (input_dir / f"{name}.csv").write_text(csv_text, encoding="utf-8")
    return Inputs(spark, str(input_dir), text_ids=text_ids)


def test_business_headers_are_mapped_to_declared_schema(spark, tmp_path):
    csv_text = (
        "\N{BYTE ORDER MARK}CustID,Monthly period,Count,99% value,MCC diversity count (sn),Mobile no.\n"
        "7,2026-06,2.5,junk,3.0,555\n"
    )
    df = _make_inputs(spark, tmp_path, transaction_aggregates=csv_text).table(
        schemas.LEDGER
    )
    assert df.dtypes == list(schemas.SCHEMAS[schemas.LEDGER].items())
    row = df.first()
    assert (row.customer_id, row.month_period, row.total_txn_count) == (
        7,
        "2026-06",
        2.5,
    )
    assert (row.p99_value, row.mcc_diversity_count, row.upi_txn_count) == (
        None,
        3,
        None,
    )


@pytest.mark.parametrize(
    "header, month",
    [("Month period", "2026-06"), ("Year,Month", "2026,6"), ("Date", "2026-06-30")],
)
def test_snapshot_requires_only_holdings_in_any_month_format(
    spark, tmp_path, header, month
):
    csv_text = f"Customer ID,{header},PL_count,CC\nC-1,{month},0.5,1\nC-1,{month},0,0\nC-2,{month},,0.5\n"
    snapshot_df = lookalikes.snapshot(
        _make_inputs(spark, tmp_path, text_ids=True, product_holdings=csv_text)
    )
    actual = snapshot_df.select(
        "customer_id", "month_period", "has_pl", "has_cc", "has_hl", "age"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("C-1", "2026-06", 1, 1, 0, None),
        ("C-2", "2026-06", 0, 0, 0, None),
    ]


def _folder(table_dir: Path, **csv_contents: str) -> str:
    table_dir.mkdir()
    for name, csv_text in csv_contents.items():
        (table_dir / f"{name} 100%.csv").write_text(csv_text)
    return str(table_dir.parent)


@pytest.mark.parametrize("bad_id", ["C-1", "17.6", "9223372036854775808"])
def test_invalid_integer_id_fails_query_even_in_last_row(spark, tmp_path, bad_id):
    csv_text = "CustID,Product\n" + "".join(
        f"{customer_id},PL\n" for customer_id in [*range(500), bad_id]
    )
    with pytest.raises(
        SparkRuntimeException, match=f"customer_id {bad_id} is not a whole number"
    ):
        _make_inputs(spark, tmp_path, product_conversions=csv_text).table(
            schemas.CONVERSIONS
        ).collect()


def test_parses_missing_padded_and_decimal_formatted_ids(spark, tmp_path):
    inputs = _make_inputs(
        spark, tmp_path, digital_login="CustID\nNA\n 7 \n8.0\n1.2E3\n9007199254740993\n"
    )
    rows = inputs.table(schemas.LOGINS, ()).orderBy("row_no").collect()
    assert [row.customer_id for row in rows] == [None, 7, 8, 1_200, 2**53 + 1]


def test_cli_reports_invalid_id(spark, tmp_path, capsys):
    _make_inputs(
        spark, tmp_path, product_holdings="CustID,Month period,PL\nC-1,2026-06,1\n"
    )
    with pytest.raises(SystemExit):
        main(
            [
                "build-snapshots",
                "--input-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path / "out"),
            ]
        )
    assert "offerloom: customer_id C-1 is not a whole number" in capsys.readouterr().err


def test_csv_headers_are_resolved_per_file_and_earlier_paths_take_precedence(
    spark, tmp_path
):
    filler_rows = "".join(
        f"2026-06,0,0,{customer_id}\n" for customer_id in range(10, 500)
    )
    input_dir = _folder(
        tmp_path / "product_holdings.csv",
        a="CustID,Month period,PL_count,CC_count\n1,2026-06,1,0\n1,2026-06,1,1\n",
        b=f"Month period,CC_count,PL_count,Customer ID\n2026-06,1,0,1\n2026-06,0,1,2\n{filler_rows}",
        c="CustID,Month period,PL_count,CC_count\n2,2026-06,1,1\n3,2026-06,0,1\n",
        d="",
    )
    actual_df = lookalikes.snapshot(Inputs(spark, input_dir)).filter(
        "customer_id < 10"
    )["customer_id", "has_pl", "has_cc"]
    assert sorted(actual_df.collect()) == [(1, 1, 0), (2, 1, 0), (3, 0, 1)]


def test_parquet_without_row_numbers_is_ordered_by_path_and_row_index(spark, tmp_path):
    (table_dir := tmp_path / "digital_login.parquet").mkdir()
    for name, customer_ids in {"01": range(3), "02": range(3, 900)}.items():
        pq.write_table(
            pa.table({"CustID": list(customer_ids)}), table_dir / f"{name}.parquet"
        )
    rows = (
        Inputs(spark, str(tmp_path))
        .table(schemas.LOGINS, ())
        .orderBy("row_no")
        .collect()
    )
    assert [row.customer_id for row in rows] == list(range(900))


def test_rejects_table_when_one_file_lacks_required_column(spark, tmp_path):
    input_dir = _folder(
        tmp_path / "product_conversions.csv",
        a="CustID,Product\n1,PL\n",
        b="Client,Product\n2,CC\n",
    )
    with pytest.raises(MissingColumnError, match="some files .* lack customer_id"):
        Inputs(spark, input_dir).table(schemas.CONVERSIONS)


def test_rejects_holdings_without_product_columns(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="has none of pl_count"):
        lookalikes.snapshot(
            _make_inputs(
                spark,
                tmp_path,
                product_holdings="CustID,Month period,Loans\n1,2026-06,1\n",
            )
        )


def test_holdings_without_month_are_treated_as_single_period(spark, tmp_path):
    demographics_csv = "CustID,Month period,Age\n1,2026-05,40\n1,unknown,41\n"
    inputs = _make_inputs(
        spark,
        tmp_path,
        product_holdings="CustID,PL\n1,1\n1,0\n2,0\n",
        customer_demographics=demographics_csv,
    )
    actual_df = lookalikes.snapshot(inputs).select(
        "customer_id", "month_period", "has_pl", "age"
    )
    assert sorted(actual_df.collect()) == [
        (1, "unknown", 1, 40),
        (2, "unknown", 0, None),
    ]


def test_reads_datasets_from_separate_subdirectories(spark, tmp_path):
    for dataset, csv_text in {
        "north": "CustID,Product\n1,PL\n",
        "south": "Product,cust_id\nCC,2\n",
    }.items():
        (tmp_path / dataset).mkdir()
        (tmp_path / dataset / "product_conversions.csv").write_text(csv_text)
    south_df = (
        Inputs(spark, str(tmp_path), dataset_folders=True)
        .table(schemas.CONVERSIONS)
        .filter("dataset = 'south'")
    )
    assert [(row.customer_id, row.product_converted) for row in south_df.collect()] == [
        (2, "CC")
    ]


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    inputs = _make_inputs(
        spark,
        tmp_path,
        product_propensity="Customer ID,Month period,PL_P\n1,2026-06,0.5\n",
    )
    with pytest.raises(MissingColumnError, match="cc_p, hl_p"):
        inputs.table(schemas.PROPENSITY)
    with pytest.raises(MissingTableError, match="product_holdings"):
        inputs.table(schemas.HOLDINGS)
    assert inputs.optional(schemas.HOLDINGS).isEmpty()


def test_csv_export_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(11)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "nan",
        "null",
        "é",
        "🙂",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    strings = [
        *tokens,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2_000)),
    ]
    df = spark.createDataFrame(
        pa.table({"first": strings, "id": range(len(strings)), "last": strings})
    ).repartition(3)
    export_csv(df, str(tmp_path), "texts")

    actual = (
        read_export(spark, str(tmp_path), "texts", df.schema).orderBy("id").collect()
    )
    assert [(row.first, row.last) for row in actual] == list(zip(strings, strings))
    for part_file in (tmp_path / "texts").glob("*.csv"):
        header, *records = parse_csv_records(part_file.read_bytes().decode())
        assert header == df.columns and all(
            first == last == strings[int(row_id)] for first, row_id, last in records
        )


def test_csv_export_preserves_numeric_values_and_overwrites_previous_export(
    spark, tmp_path
):
    schema = "id bigint, x double, text string"
    export_csv(
        spark.createDataFrame([(0, 0.0, "old")], schema), str(tmp_path), "numbers"
    )
    rows = [
        (1, math.inf, ""),
        (2, -math.inf, None),
        (3, math.nan, " "),
        (2**63 - 1, 0.1 + 0.2, "1"),
        (None,) * 3,
    ]
    export_csv(spark.createDataFrame(rows, schema), str(tmp_path), "numbers")
    actual = read_export(spark, str(tmp_path), "numbers", schema).collect()
    assert set(map(tuple, actual)) == {
        (1, math.inf, None),
        (2, -math.inf, None),
        (3, None, " "),
        *rows[3:],
    }


def test_missing_export_raises_unless_optional(spark, tmp_path):
    assert read_export(spark, str(tmp_path), "absent", "id int", required=False) is None
    with pytest.raises(MissingTableError):
        read_export(spark, str(tmp_path), "absent", "id int")


def test_overwrites_only_existing_tables_of_same_format(spark, out):
    saved_df = out.write("offers", spark.range(3))
    with pytest.raises(InputError, match="not replacing"):
        export_csv(saved_df, out.path, "offers")
    assert out.write("offers", spark.range(5)).count() == 5

    Path(out.path, "offers", "minutes.txt").write_text("keep me")
    with pytest.raises(InputError, match="minutes.txt"):
        out.write("offers", spark.range(7))


def test_child_path_prevents_path_traversal():
    names = ["..", ".", "", "../other", "a/b", "a%2Fb", "*"]
    child_paths = [Path(files.child_path("/base", name)).resolve() for name in names]
    assert {path.parent for path in child_paths} == {Path("/base")} and len(
        set(child_paths)
    ) == len(names)


def test_output_directory_names_support_special_characters(spark, out):
    for name in ("North / East*", "_hidden", "Zoë: 100%"):
        out.subfolder(name).write("offers", spark.range(2))
        assert out.subfolder(name).read("offers").count() == 2


def test_keyed_table_upsert_keeps_latest_row_per_key(spark, tmp_path):
    expected = {}
    for batch_id in range(5):
        updates = {batch_id: batch_id, batch_id + 1: batch_id, 100: batch_id}
        table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key int, value int"),
            f"load-{batch_id}",
        )
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert table.last_label() == "load-4"
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_failed_upsert_is_not_visible_to_readers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), "first")
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('executor lost')) AS id"
            ),
            "second",
        )
    assert (table.last_label(), table.read().count()) == ("first", 2)
    table.upsert(spark.range(9), "second")
    assert table.read().count() == 9
