"""Test ingestion of landed CSV files against a character-by-character reference parser.

The files defined here are synthetic, and many are deliberately malformed.
"""

import random
import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from offerloom.catalog import FLAG_COLUMNS, PRODUCT_NAMES
from offerloom.jobs import holdings_upsert, ingest
from offerloom.sources import schemas
from offerloom.sources.inputs import Inputs
from tests import made_up_bank
from tests.brute_force import parse_csv_records

HOLDINGS_FILES = [
    "\N{BYTE ORDER MARK}CustID,Year,Month,PL_count,CC\r\n1,2026,6,0.5,0.5\r\n\r\n2,2026,13,two,1\r\n3,26,06,1,1",
    'cust_id,Customer ID,Date,PL,PL_count,note\n9," 4\t",2026-04-30,1,0,"a,""b""\nc"\n9,5,2026-04-31,1,NaN,\\"\n',
    "customer_id,customer_id,Monthly period,Date\n6,7,2026-6,2026-06-01\n6\n8.0,7,2026-06,\n006,7,2026-06,,\n",
    "Customer_ID,Year,SA\n1234567890123456789,2026,1\n123456789012345678,2026,1.0\n",
    "Account holder,PL\n1,1\n",
    'CustID,PL\n1,"cut off',
    'CustID,PL\n1,"1"x\n',
    "CustID,PL\n",
    "\n\r\n",
    None,
    "CustID,Month period,MF\n"
    + "".join(f'{i % 900},2026-05,"{i % 7}"\n' for i in range(30_000)),
    "CustID,Month period,MF\n3,2026-05,0\n3,2026-05,1\n",
    'CustID,note\n1,"' + 'long "" text, ' * 50_000 + '"\n',
]
CONVERSION_FILES = [
    "CustID,Product,Product converted\n1,CC,pl\n1,CC, Personal Loan \n2,CC,Credit  Card\nNA,CC,CC\n",
    "CustID,Offer taken\n1,PL\n",
    "product_code,cust_id\nPL,1\n",
]


@pytest.fixture(scope="module")
def files(sample_dir) -> list[dict]:
    rng = random.Random(5)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "\N{BYTE ORDER MARK}",
        "🙂",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    texts_by_kind = {
        "holdings": HOLDINGS_FILES,
        "conversions": CONVERSION_FILES,
        "footfall": fuzzed_texts,
    }
    synthetic_files = [
        {
            "file_kind": kind,
            "file_name": "desk.csv",
            "csv_text": text,
            "loaded_at": datetime(2026, 7, 1),
        }
        for kind in texts_by_kind
        for text in texts_by_kind[kind]
    ]
    sample_files = pq.read_table(f"{sample_dir}/landed_files.parquet").to_pylist()
    return [
        file | {"file_id": file_id}
        for file_id, file in enumerate(synthetic_files + sample_files)
    ]


@pytest.fixture(scope="module")
def landed_dir(files, tmp_path_factory) -> str:
    return made_up_bank.save(
        {schemas.LANDED_FILES: files}, tmp_path_factory.mktemp("landed")
    )


def _get_first_value(fields: dict, headers) -> str | None:
    return next((fields[header] for header in headers if header in fields), None)


def _iter_customer_records(files, kind):
    for file in files:
        header, *records = (
            file["file_kind"] == kind and parse_csv_records(file["csv_text"])
        ) or [[]]
        for record_no, record in enumerate(records, 1):
            fields = {
                name: value.strip(" \t\n\v\f\r")
                for name, value in reversed(list(zip(header, record)))
            }
            customer_id = _get_first_value(fields, schemas.CUSTOMER_HEADERS) or ""
            if len(record) == len(header) and re.fullmatch("[0-9]{1,18}", customer_id):
                yield file, record_no, int(customer_id), fields


def _parse_month(fields: dict) -> str | None:
    if (period := _get_first_value(fields, schemas.MONTH_HEADERS)) is not None:
        date_str = f"{period}-01"
    elif "Year" in fields and "Month" in fields:
        date_str = f"{fields['Year']}-{fields['Month']:0>2}-01"
    elif "Date" in fields:
        date_str = fields["Date"]
    else:
        return "unknown"
    try:
        return (
            date_str[:7]
            if date.fromisoformat(date_str).isoformat() == date_str
            else None
        )
    except ValueError:
        return None


def _flag(fields: dict, code: str) -> int:
    try:
        return int(
            float(fields[f"{code}_count"]) > 0
            if f"{code}_count" in fields
            else float(fields.get(code, 0)) >= 1
        )
    except ValueError:
        return 0


@pytest.fixture(scope="module")
def holdings(files) -> list[tuple]:
    return [
        (
            file["file_id"],
            record_no,
            customer_id,
            _parse_month(fields),
            *(_flag(fields, code) for code in FLAG_COLUMNS),
        )
        for file, record_no, customer_id, fields in _iter_customer_records(
            files, "holdings"
        )
    ]


@pytest.fixture(scope="module")
def merged_holdings(files, holdings) -> Counter:
    by_precedence = sorted(
        holdings, key=lambda row: (files[row[0]]["loaded_at"], row[0], -row[1])
    )
    deduplicated = {
        row[2:4]: (*row[2:], *row[:2])
        for row in by_precedence
        if row[3] not in (None, "unknown")
    }
    return Counter(deduplicated.values())


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_inventory_matches_reference_parser(spark, landed_dir, files):
    expected = []
    for file in files:
        stats = ("unreadable", None, None, None)
        if records := parse_csv_records(file["csv_text"]):
            stats = (
                "ok",
                len(records[0]),
                len(records) - 1,
                sum(len(r) != len(records[0]) for r in records),
            )
        expected.append((file["file_id"], file["file_kind"], *stats))
    assert _rows(ingest.landed_file_inventory(spark, landed_dir)) == Counter(expected)


def test_ingests_holdings_and_writes_rejects(spark, landed_dir, holdings, out):
    assert _rows(ingest.ingest_holdings_files(spark, landed_dir, out.path)) == Counter(
        holdings
    )
    is_synthetic = f"file_id < {len(HOLDINGS_FILES)}"
    assert dict(
        out.read("rejected_holdings_files")
        .filter(is_synthetic)["file_id", "reason"]
        .collect()
    ) == {
        4: "no customer column",
        **dict.fromkeys((5, 6, 8, 9), "unreadable"),
    }
    assert set(_rows(out.read("rejected_holdings_records").filter(is_synthetic))) == {
        (2, 2, "6", "wrong number of fields"),
        (2, 3, "8.0,7,2026-06,", "bad customer id"),
        (2, 4, "006,7,2026-06,,", "wrong number of fields"),
        (3, 1, "1234567890123456789,2026,1", "bad customer id"),
    }


def test_ingests_conversions_and_writes_rejects(spark, landed_dir, files, out):
    code_by_alias = {
        alias.lower(): code
        for code, name in PRODUCT_NAMES.items()
        for alias in (code, name)
    }
    file_ids_by_key = {}
    for file, _, customer_id, fields in _iter_customer_records(files, "conversions"):
        if code := code_by_alias.get(
            (_get_first_value(fields, schemas.PRODUCT_HEADERS) or "").lower()
        ):
            file_ids_by_key.setdefault((customer_id, code), []).append(file["file_id"])
    expected = Counter(
        (*key, len(file_ids), min(file_ids))
        for key, file_ids in file_ids_by_key.items()
    )
    assert (
        _rows(ingest.ingest_conversion_files(spark, landed_dir, out.path)) == expected
    )
    assert (1, "PL", 3, len(HOLDINGS_FILES)) in expected
    assert "no product column" in {
        row.reason for row in out.read("rejected_conversions_files").collect()
    }
    assert "unknown product" in {
        row.reason for row in out.read("rejected_conversions_records").collect()
    }


def test_upsert_keeps_records_from_latest_file(spark, landed_dir, merged_holdings):
    assert (
        _rows(holdings_upsert.holdings_file_upsert(spark, landed_dir))
        == merged_holdings
    )


def test_upsert_handles_interrupted_and_out_of_order_loads(
    spark, landed_dir, files, merged_holdings, out, monkeypatch
):
    landed_df = Inputs(spark, landed_dir).table(schemas.LANDED_FILES)
    interrupted_store = holdings_upsert.HoldingsStore(out)
    monkeypatch.setattr(interrupted_store.loaded_files, "upsert", lambda *_: None)
    interrupted_store.load(landed_df.filter("file_id > 10"))

    store = holdings_upsert.HoldingsStore(out)
    store.load(landed_df.filter("file_id <= 10"))
    store.load(landed_df)
    assert _rows(store.read()) == merged_holdings
    assert store.loaded_files.read().count() == sum(
        file["file_kind"] == "holdings" for file in files
    )
