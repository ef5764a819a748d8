"""Generate a small synthetic banking dataset with deliberate data quality issues.

It includes null keys, invalid months, duplicate and conflicting rows, NaN and infinities, padded and inconsistently
spelled strings, key skew (one customer has a third of all transactions), many identical customers, and a singleton
cluster.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offerloom.catalog import COUNT_COLUMNS, PRODUCT_NAMES, PRODUCTS, PROPENSITY_COLUMNS
from offerloom.sources import schemas
from offerloom.sources.parquet_files import ARROW_TYPES

CUSTOMERS = range(1, 161)
LONER, BUSY_CUSTOMER = 1, 2
# These customers appear only in holdings and propensities and have identical holdings, so their vectors are equal.
IDENTICAL_CUSTOMERS = range(101, 161)
MONTHS = (4, 5, 6)

FLAGS = ["Y", "Y", "N", "N", "y", "Yes", "TRUE", "1", "1.0", " Y", None]
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    " ",
    "Missing",
    "UNKNOWN",
    "a|b",
    'it\'s \\ ${x} "so"',
    "Zoë 🙂",
]
INVALID_MONTHS = [None, "", "NaT", "unknown", "2026-6", "2026-13", "2026-06\n"]
AMOUNTS = [
    "-12.5",
    "+3",
    " 7.25\t",
    "2.5e3",
    ".75",
    "5.",
    "1,250.00",
    "N/A",
    "inf",
    "NaN",
    "1e999",
    "2d",
    "",
    None,
]
CATEGORIES = {
    "constitution_flag": ["PERSONAL"],
    "occupation": ["SALARIED", "salaried ", "Wholesale", "Retired"],
    "city": [f"Town {number}" for number in range(90)],
    "tier_map": ["Metro", "Outer metro", "Village"],
    "persona": ["Careful_Planner", "HNI_Investor", "Value_Hunter", " Value_Hunter"],
    "lifestage": ["Married_Family", "Single"],
    "macro_cluster_persona": ["Hearth", "Hearth", "Spark", "Summit"],
    "income_band": ["Mass", "HNI"],
}
SCALES = {
    "age": 40,
    "risk_profile_score": 640,
    "monthly_income_proxy": 60_000,
    "avg_monthly_balance_proxy": 70_000,
}

Tables = dict[str, list[dict]]


class _BankDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables: Tables = {name: [] for name in schemas.SCHEMAS}

    def sometimes(self, default, edge_cases: list, probability: float = 0.06):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def value(self, column: str, data_type: str):
        if data_type == "double":
            base_value = round(
                SCALES.get(column, 9) * self.random.lognormvariate(0, 0.5), 1
            )
            return self.sometimes(
                base_value,
                [None, math.nan, math.inf, -math.inf, -1.0, 0.0, base_value * 50],
            )
        if data_type in ("int", "bigint"):
            return self.sometimes(self.random.randrange(6), [None, -1, 999])
        if (
            column.endswith("_flag")
            and column not in CATEGORIES
            or column == "is_recurring_txn"
        ):
            return self.random.choice(FLAGS)
        if data_type == "string":
            base_value = self.random.choice(
                CATEGORIES.get(column, ["north", "south", "South"])
            )
            return (
                base_value
                if column == "constitution_flag"
                else self.sometimes(base_value, EDGE_CASE_TEXTS)
            )
        return None

    def product(self) -> str | None:
        code = self.random.choice(PRODUCTS)
        return self.sometimes(
            code, [f" {code}\t", code.lower(), PRODUCT_NAMES[code], "GL", "", None], 0.2
        )

    def add(self, table: str, customer: int, month: int, **overrides) -> None:
        schema = schemas.SCHEMAS[table]
        rows = self.tables[table]
        loaded_at = datetime(2026, month, self.random.randint(1, 28)) + timedelta(
            days=self.sometimes(0, [3, 31], 0.2)
        )
        common_fields = {
            "dataset": (
                "pilot" if customer % 10 == 0 else ("upland", "coastal")[customer % 2]
            ),
            "customer_id": (
                customer
                if customer == LONER
                else self.sometimes(customer, [None], 0.02)
            ),
            "month_period": self.sometimes(
                f"2026-{month:02d}", INVALID_MONTHS, 0.03 * (customer != LONER)
            ),
            "loaded_at": loaded_at,
        }
        row = (
            {name: self.value(name, data_type) for name, data_type in schema.items()}
            | common_fields
            | overrides
        )
        for delay_hours in range(self.sometimes(1, [2, 3])):
            load_metadata = {
                "row_no": len(rows) + 1,
                "loaded_at": loaded_at + timedelta(hours=delay_hours),
            }
            rows.append({name: (row | load_metadata)[name] for name in schema})

    def customer_month(self, customer: int, month: int) -> None:
        edge_scores = [None, math.nan, math.inf, 1.3, -0.04, 0.6, 0.6, 0.45]
        scores = {
            name: self.sometimes(self.random.random(), edge_scores, 0.2)
            for name in PROPENSITY_COLUMNS.values()
        }
        self.add(schemas.PROPENSITY, customer, month, **scores)

        edge_counts = [0.5, 1.5, -1.0, None, math.nan, math.inf]
        counts = {
            name: self.sometimes(self.random.choice([0, 0, 1]), edge_counts)
            for name in COUNT_COLUMNS.values()
        }
        if customer in IDENTICAL_CUSTOMERS:
            counts = dict.fromkeys(counts, 0.0) | {"sa_count": 1.0}
        elif customer % 25 == 0:
            counts = dict.fromkeys(counts, float(customer % 2))
        period = self.sometimes(
            (2026, month),
            [(None, month), (26, month), (2026, 13)],
            0.03 * (customer != LONER),
        )
        self.add(
            schemas.HOLDINGS,
            customer,
            month,
            snap_year=period[0],
            snap_month=period[1],
            **counts,
        )
        if customer in IDENTICAL_CUSTOMERS:
            return

        singleton_overrides = (
            {"macro_cluster_persona": "Collector"} if customer == LONER else {}
        )
        self.add(schemas.DEMOGRAPHICS, customer, month, **singleton_overrides)
        self.add(schemas.LEDGER, customer, month)
        self.add(
            schemas.LOGINS,
            customer,
            month,
            date_of_login=self.sometimes(date(2026, month, 9), [None]),
        )
        for _ in range(150 if customer == BUSY_CUSTOMER else self.random.randrange(7)):
            self.add(
                schemas.TRANSACTIONS,
                customer,
                month,
                txn_amount=self.sometimes(
                    f"{self.random.uniform(1, 900):.2f}", AMOUNTS, 0.2
                ),
                product_linked=self.product(),
                cr_de=self.random.choice(["CR", "DE", "de", "REV", " CR", None]),
                txn_channel=self.random.choice(
                    ["MOBILE_APP", "mobile_app", "BRANCH", "ATM", "", None]
                ),
            )
        for _ in range(self.random.randrange(4)):
            click_ts = self.sometimes(
                datetime(2026, month, self.random.randint(1, 3), 23, 59, 59, customer),
                [None],
            )
            self.add(
                schemas.CLICKS,
                customer,
                month,
                product_code=self.product(),
                click_ts=click_ts,
            )


def generate_tables(seed: int = 7) -> Tables:
    generator = _BankDataGenerator(seed)
    for month in MONTHS:
        for customer in CUSTOMERS:
            for _ in range(
                1 if customer == LONER else generator.sometimes(1, [0, 2], 0.15)
            ):
                generator.customer_month(customer, month)
    for customer in [*CUSTOMERS, 9_999]:
        for _ in range(generator.random.choice([0, 1, 1, 3]) * (customer % 10 != 0)):
            day = generator.sometimes(
                date(2026, 7, generator.random.randint(1, 5)), [None], 0.2
            )
            generator.add(
                schemas.CONVERSIONS,
                customer,
                7,
                product_converted=generator.product(),
                conversion_date=day,
            )
    generator.tables[schemas.METADATA] = [
        {"product_code": code, "product_name": name, "product_family": "Borrowing"}
        for code, name in [
            ("PL", "Quick Loan"),
            ("CC", 'Card "Plus"'),
            ("RD", None),
            ("sa", "Wrong"),
            ("GL", "Gold"),
        ]
    ]
    generator.tables[schemas.REGISTRY] = [
        {"dataset": name, "dataset_role": f"{name} book"}
        for name in ("upland", "coastal", "pilot", "../islands")
    ]
    for rows in generator.tables.values():
        generator.random.shuffle(rows)
    return generator.tables


def to_arrow(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input's declared schema, filling missing columns with nulls."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in schemas.SCHEMAS[table].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def save(tables: Tables, output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow(name, rows), output_dir / f"{name}.parquet", write_statistics=False
        )
    return str(output_dir)
