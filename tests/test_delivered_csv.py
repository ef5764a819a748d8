"""Parallel reads of large CSV files match the rows and order of a single-task read. All test data is synthetic."""

import csv
import gzip
import io
import random

import pytest

from offerloom.sources.delivered_csv import (
    BY_LINES,
    STITCHED,
    WHOLE,
    read_as_text,
    inspect_csv_files,
)
from offerloom.sources.inputs import Inputs
from offerloom.sources.parts import ROWS_PER_FILE
from offerloom.sources.schemas import DEMOGRAPHICS

HEADER = ["Adviser notes", "CustID", "City"]
FIELD_FRAGMENTS = ['"', ",", " ", "\\", "é", "🙂", "word", '","']


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits files of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    return session


def _records(count: int, fragments: list[str]) -> list[list]:
    rng = random.Random(count)
    return [
        [
            "".join(rng.choices(fragments, k=n % 7)),
            n,
            "".join(rng.choices(fragments, k=n % 3)),
        ]
        for n in range(count)
    ]


def _text(records: list[list], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [HEADER, *records[:5], [], *records[5:]]
    )
    return buffer.getvalue()


def _rows(session, input_dir) -> list[tuple]:
    df = Inputs(session, str(input_dir)).table(DEMOGRAPHICS, ())
    return sorted(
        map(
            tuple, df.select("row_no", "adviser_notes", "customer_id", "city").collect()
        )
    )


def _numbered(records: list[list]) -> list[tuple]:
    return [
        (row_no, notes or None, customer, city or None)
        for row_no, (notes, customer, city) in enumerate(records)
    ]


def _get_read_methods(session, path) -> list[str]:
    return [
        row.method for row in sorted(inspect_csv_files(session, str(path)).collect())
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_without_multiline_fields_is_split_without_shuffle(
    splitting, tmp_path, capsys, line_end
):
    records = _records(900, FIELD_FRAGMENTS)
    path = tmp_path / f"{DEMOGRAPHICS}.csv"
    path.write_bytes(
        f'\N{BYTE ORDER MARK}{_text(records, line_end)}5" pipe,900,'.encode()
    )
    [part] = read_as_text(splitting, str(path))
    assert part.table.selectExpr("spark_partition_id()").distinct().count() > 5
    assert _rows(splitting, tmp_path) == _numbered([*records, ['5" pipe', 900, ""]])
    part.placed().explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_large_file_with_multiline_fields_is_split(splitting, tmp_path):
    records = _records(600, [*FIELD_FRAGMENTS, "\n", "\n\n", "\r\n"])
    path = tmp_path / f"{DEMOGRAPHICS}.csv"
    records[300][0] = "a note that looks like records,1,x\n" * 200
    path.write_bytes(f"\N{BYTE ORDER MARK}{_text(records)}".encode())
    assert _get_read_methods(splitting, path) == [STITCHED]
    assert not any(
        file.endswith(".csv")
        for file in read_as_text(splitting, str(path))[0].table.inputFiles()
    )
    assert _rows(splitting, tmp_path) == _numbered(records)


@pytest.mark.parametrize(
    "line_end, flaw",
    [("\r\n", ""), ("\n", 'pipe 5",1,x\nrod 7",2,y\n'), ("\n", 'x,3,"cut\n')],
)
def test_split_read_matches_whole_file_read_even_with_malformed_quotes(
    spark, splitting, tmp_path, line_end, flaw
):
    path = tmp_path / f"{DEMOGRAPHICS}.csv"
    path.write_bytes(
        (_text(_records(400, [*FIELD_FRAGMENTS, line_end]), line_end) + flaw).encode()
    )
    assert (_get_read_methods(spark, path), _get_read_methods(splitting, path)) == (
        [WHOLE],
        [STITCHED],
    )
    assert _rows(splitting, tmp_path) == _rows(spark, tmp_path)


def test_bare_quotes_in_unquoted_fields_do_not_prevent_splitting(splitting, tmp_path):
    rng = random.Random(5)
    path = tmp_path / f"{DEMOGRAPHICS}.csv"
    fields = [
        'pipe 5"',
        'a "so-called" saver',
        '6"x4""',
        "plain",
        '"two\nlines"',
        '"\n""quoted"",\n"',
        '",\n,"',
        "",
    ]
    text = _text([]) + "".join(
        f"{rng.choice(fields)},{n},{rng.choice(fields)}\n" for n in range(800)
    )
    path.write_bytes(text.encode())
    assert not any(
        file.endswith(".csv")
        for file in read_as_text(splitting, str(path))[0].table.inputFiles()
    )
    _, *records = filter(None, csv.reader(io.StringIO(text)))
    assert _rows(splitting, tmp_path) == _numbered(
        [[notes, int(n), city] for notes, n, city in records]
    )


def test_all_read_methods_preserve_row_order_and_partition_columns(splitting, tmp_path):
    plain = _text(_records(300, FIELD_FRAGMENTS)).encode()
    multiline = _text(_records(300, [*FIELD_FRAGMENTS, "\n"])).encode()
    contents = {
        "a/x.csv": multiline,
        "b/x.csv": plain,
        "c/x.csv.gz": gzip.compress(multiline),
        "d/blank.csv": b"\n \n",
    }
    for name, content in contents.items():
        (path := tmp_path / f"{DEMOGRAPHICS}.csv" / f"dataset={name}").parent.mkdir(
            parents=True
        )
        path.write_bytes(content)
    assert _get_read_methods(splitting, path.parents[1]) == [STITCHED, BY_LINES, WHOLE]
    actual_df = (
        Inputs(splitting, str(tmp_path))
        .table(DEMOGRAPHICS, ())
        .select("row_no", "dataset", "customer_id")
    )
    expected = [
        (rank * ROWS_PER_FILE + n, dataset, n)
        for rank, dataset in enumerate("abc")
        for n in range(300)
    ]
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize("text", ["", "CustID,Month period\n"])
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, text):
    (tmp_path / f"{DEMOGRAPHICS}.csv").write_text(text)
    assert Inputs(spark, str(tmp_path)).optional(DEMOGRAPHICS).isEmpty()
