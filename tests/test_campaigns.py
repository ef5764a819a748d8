"""Test contact lists and compare offer allocation with a sequential greedy reference."""

import random
from collections import Counter

import pytest

from offerloom import InputError
from offerloom.catalog import PRODUCTS
from offerloom.cli import main
from offerloom.jobs.campaigns import offer_allocation_job
from offerloom.operators import campaigns

SCORES_SCHEMA = (
    "customer_id bigint, product_code string, has_product int, hybrid_score double"
)


def allocate_sequentially(rows: list[tuple], capacities: dict[str, int]) -> list[tuple]:
    outcomes = {customer: ("holds_all", None, None, None) for customer, *_ in rows}
    allocated_counts = Counter()
    attempt_counts = Counter()
    for _, customer, product, score in sorted(
        (-round(x, 9), n, code, x) for n, code, held, x in rows if not held
    ):
        attempt_counts[customer] += 1
        if outcomes[customer][0] != "offered":
            outcomes[customer] = ("no_capacity", None, None, None)
            if allocated_counts[product] < capacities[product]:
                allocated_counts[product] += 1
                outcomes[customer] = (
                    "offered",
                    product,
                    pytest.approx(score),
                    attempt_counts[customer],
                )
    return [(customer, *outcomes[customer]) for customer in sorted(outcomes)]


def test_allocation_matches_sequential_reference_with_ties_and_varied_capacities(
    spark, monkeypatch
):
    monkeypatch.setattr(campaigns, "CANDIDATES_PER_LOT", 16)
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n, code, rng.choice([0, 0, 1]), rng.choice([0.5, 0.5, 0.1]))
        for n in range(150)
        for code in PRODUCTS
    ]
    rows += [(150, code, 1, 0.0) for code in PRODUCTS]
    capacities = dict(zip(PRODUCTS, (0, 1, 7, 999, 30, 12)))
    actual_df = campaigns.allocate_offers(
        session.createDataFrame(rows, SCORES_SCHEMA), capacities
    )
    assert sorted(map(tuple, actual_df.collect())) == allocate_sequentially(
        rows, capacities
    )


def test_rejects_capacity_for_unknown_product(spark, bank_dir):
    with pytest.raises(InputError, match="capacity"):
        offer_allocation_job(spark, bank_dir, capacities={"GL": 3})


def test_contact_lists_are_written_per_month_and_conversions_are_optional(
    bank_dir, out
):
    command = ["build-campaigns", "--input-dir", bank_dir, "--output-dir", out.path]
    main(command)
    main(
        [
            *command,
            "--feature-month",
            "2026-05",
            "--input",
            f"product_conversions={out.path}/absent",
        ]
    )
    may, june = (
        out.subfolder(month).read("gains").collect() for month in ("2026-05", "2026-06")
    )
    assert len(may) == len(june) == 60 and {
        (row.conversions, row.lift) for row in may
    } == {(0, None)}
    assert {(row.captured_share, row.lift) for row in june if row.decile == 10} == {
        (1, 1)
    }
    assert (
        sum(row.customers for row in june)
        == out.subfolder("2026-06").read("contact_lists").count()
    )
