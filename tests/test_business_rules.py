"""Test scoring rules on synthetic customers against hand-calculated expected values."""

import pytest

from offerloom import presets
from offerloom.catalog import FLAG_COLUMNS, PRODUCTS, RATE_COLUMNS
from offerloom.operators import cluster_report, cooccurrence, holdout, scores, segments
from offerloom.operators.ranking import ranking_keys, unpack_with_ranks
from offerloom.operators.signals import profile_fit_expr

PROFILE_SCHEMA = (
    "age double, monthly_income_proxy double, total_txn_count double, avg_monthly_balance_proxy double, "
    "risk_profile_score double, salary_credit_flag string, occupation string, tier_map string, lifestage string, "
    "persona string"
)
# Maps a customer's only non-null (column, value) to the baseline points it adds for PL, CC, HL, SA, RD and MF.
EXPECTED_POINTS = {
    ("age", 20.9): (0, 0, 0, 0, 0, 0),
    ("age", 21.0): (0, 20, 0, 0, 0, 0),
    ("age", 24.0): (20, 20, 0, 0, 0, 0),
    ("age", 25.0): (20, 20, 0, 0, 0, 10),
    ("age", 28.0): (20, 20, 20, 0, 0, 10),
    ("age", 30.0): (20, 20, 20, 0, 20, 10),
    ("age", 55.0): (20, 20, 20, 0, 20, 10),
    ("age", 55.1): (0, 20, 20, 0, 20, 10),
    ("age", 60.0): (0, 20, 20, 0, 20, 10),
    ("age", 60.1): (0, 0, 0, 0, 20, 0),
    ("monthly_income_proxy", 29_999.0): (0, 0, 0, 0, 0, 0),
    ("monthly_income_proxy", 30_000.0): (0, 0, 0, 0, 10, 0),
    ("monthly_income_proxy", 40_000.0): (0, 20, 0, 0, 10, 0),
    ("monthly_income_proxy", 50_000.0): (15, 20, 0, 0, 10, 0),
    ("monthly_income_proxy", 75_000.0): (15, 20, 0, 0, 10, 20),
    ("monthly_income_proxy", 100_000.0): (15, 20, 25, 0, 10, 20),
    ("total_txn_count", 2.9): (0, 0, 0, 0, 0, 0),
    ("total_txn_count", 3.0): (0, 0, 0, 15, 0, 0),
    ("total_txn_count", 10.0): (15, 0, 0, 15, 0, 0),
    ("total_txn_count", 15.0): (15, 15, 0, 15, 0, 0),
    ("avg_monthly_balance_proxy", 9_999.0): (0, 0, 0, 0, 0, 0),
    ("avg_monthly_balance_proxy", 10_000.0): (0, 0, 0, 10, 0, 0),
    ("avg_monthly_balance_proxy", 50_000.0): (0, 0, 0, 10, 15, 0),
    ("avg_monthly_balance_proxy", 200_000.0): (0, 0, 10, 10, 15, 0),
    ("risk_profile_score", 649.0): (0, 0, 0, 0, 0, 0),
    ("risk_profile_score", 650.0): (0, 0, 0, 0, 0, 20),
    ("salary_credit_flag", "y"): (20, 0, 0, 0, 0, 0),
    ("salary_credit_flag", "Yes"): (0, 0, 0, 0, 0, 0),
    ("occupation", "Wholesale"): (20, 0, 0, 0, 0, 0),
    ("tier_map", "Outer METRO"): (0, 10, 0, 0, 0, 0),
    ("lifestage", "Unmarried"): (0, 0, 15, 0, 0, 0),
    ("persona", "Conservative planner"): (0, 0, 0, 0, 15, 0),
    ("persona", "Affluent investor"): (0, 0, 0, 0, 0, 15),
}


def test_profile_fit_at_every_threshold(spark):
    customers_df = spark.createDataFrame(
        [dict([attribute]) for attribute in EXPECTED_POINTS], PROFILE_SCHEMA
    )
    actual = customers_df.selectExpr(
        profile_fit_expr("baseline"), profile_fit_expr("hybrid")
    ).collect()
    for ((column, value), points), (baseline, hybrid) in zip(
        EXPECTED_POINTS.items(), actual
    ):
        expected = [
            base + bonus for base, bonus in zip((30, 30, 30, 60, 30, 30), points)
        ]
        assert baseline == [total_points / 100 for total_points in expected], (
            column,
            value,
        )
        if column != "total_txn_count":
            assert hybrid == baseline
        elif value == 15:
            assert hybrid == [0.40, 0.45, 0.30, 0.70, 0.30, 0.30]


@pytest.mark.parametrize(
    "labels, edges",
    [
        (
            presets.BASELINE_REASONS,
            {
                ("propensity_score", 0.65): "high propensity",
                ("propensity_score", 0.45): "medium propensity",
                ("digital_intent_score", 0.25): "recent digital intent",
                ("transaction_interest_score", 0.20): "related transaction activity",
                ("profile_fit_score", 0.3 + 0.15 + 0.2): "customer profile fit",
                ("customer_activity_score", 0.40): "active customer",
            },
        ),
        (
            presets.HYBRID_REASONS,
            {
                ("propensity_score", 0.60): "high propensity",
                ("propensity_score", 0.40): "medium propensity",
                ("cooccurrence_score_norm", 0.50): "similar to products already held",
                ("segment_affinity_score_norm", 0.50): "strong segment fit",
                ("digital_intent_score", 0.25): "recent digital product interest",
                ("transaction_interest_score", 0.20): "related transaction activity",
                ("profile_fit_score", 0.65): "customer profile fit",
            },
        ),
    ],
)
def test_reasons_at_and_just_under_every_threshold(spark, labels, edges):
    signals = {signal: 1.0 for signal, _ in edges}
    rows = [
        {signal: threshold - delta}
        for delta in (0, 1e-6)
        for signal, threshold in edges
    ] + [signals, {"has_product": 1}]
    df = spark.createDataFrame(
        rows,
        ", ".join(["has_product int", *(f"{signal} double" for signal in signals)]),
    )
    reasons = list(edges.values())
    reasons_below_threshold = [
        "medium propensity",
        *["low/neutral signal"] * (len(edges) - 1),
    ]
    expected = [
        *reasons,
        *reasons_below_threshold,
        "; ".join([reasons[0], *reasons[2:]]),
        "held",
    ]
    assert [
        row[0] for row in df.selectExpr(scores.reason(labels, "held")).collect()
    ] == expected


def test_tie_breaking_for_each_recommender(spark):
    rows = [
        (1, "2026-06", c, int(c == "CC"), 0.5 + 1e-12 * (c == "SA"), int(c == "RD"))
        for c in PRODUCTS
    ]
    columns = [
        "customer_id",
        "month_period",
        "product_code",
        "has_product",
        "hybrid_score",
        "neighbor_support",
    ]
    tied_df = spark.createDataFrame(rows, columns).selectExpr(
        "*", "hybrid_score AS recommendation_score"
    )

    def get_ranked_products(offers_df) -> list[str]:
        return [
            row.product_code
            for row in offers_df.orderBy("recommendation_rank").collect()
        ]

    assert get_ranked_products(scores.baseline_offers(tied_df, 6)) == [
        "PL",
        "HL",
        "SA",
        "RD",
        "MF",
    ]
    assert get_ranked_products(scores.hybrid_offers(tied_df, 6)) == [
        "HL",
        "MF",
        "PL",
        "RD",
        "SA",
    ]

    flags_df = spark.createDataFrame(
        [[row[3] for row in rows]], list(FLAG_COLUMNS.values())
    )
    sort_keys = ranking_keys(
        lambda index: f"{rows[index][4]}D", lambda index: str(rows[index][5])
    )
    assert get_ranked_products(unpack_with_ranks(flags_df, sort_keys, 3).dropna()) == [
        "RD",
        "PL",
        "HL",
    ]


@pytest.fixture(scope="module")
def four_customers(spark):
    """Build three customers in one segment (loan and card, loan, no products) and a single-member segment (loan)."""
    holdings = {
        1: ("many", 1, 1),
        2: ("many", 1, 0),
        3: ("many", 0, 0),
        4: ("alone", 1, 0),
    }
    rows = [
        (customer, "2026-06", segment, [*flags, 0, 0, 0, 0])
        for customer, (segment, *flags) in holdings.items()
    ]
    monthly_df = spark.createDataFrame(
        rows, ["customer_id", "month_period", "segment_key", "has_product"]
    )
    return cooccurrence.with_portfolio(monthly_df)


def test_affinity_is_leave_one_out_and_singleton_segment_uses_base_rate(four_customers):
    lookup = segments.build_segment_lookup(four_customers)
    actual = segments.with_affinity(
        four_customers, lookup, segments.base_rates(lookup.table)
    ).collect()
    expected = {1: [0.5, 0], 2: [0.5, 0.5], 3: [1, 0.5], 4: [0.75, 0.25]}
    assert {
        row.customer_id: row.segment_affinity_score[:2] for row in actual
    } == expected


def test_cooccurrence_lift_and_empty_portfolio_score(four_customers):
    pairs = {
        row[:2]: row[-2:]
        for row in cooccurrence.product_pairs(four_customers).collect()
    }
    assert pairs.pop(("CC", "PL")) == pytest.approx((1 / 3, 4 / 3))
    assert pairs.pop(("PL", "CC")) == pytest.approx((1, 4 / 3))
    assert list(pairs.values()) == [(0, 0)] * 34

    scored_df = cooccurrence.with_cooccurrence(
        four_customers, cooccurrence.HoldingPatterns.of(four_customers)
    )
    actual = [
        score
        for row in scored_df.orderBy("customer_id").collect()
        for score in row.cooccurrence_score[:2]
    ]
    assert actual == pytest.approx([1 / 2, 1 / 6, 0, 1 / 3, 3 / 4, 1 / 4, 0, 1 / 3])


def test_holdout_product_ranks_only_against_unheld_products_with_alphabetical_tie_break(
    spark,
):
    # Whether PL or RD is held out, SA scores higher, CC and MF tie with it and sort first, and HL scores lower.
    rows = [
        (1, [1, 0, 0, 0, 1, 0], [0.5, 0.5, 0.1, 0.9, 0.5, 0.5]),
        (2, [1, 0, 0, 0, 0, 0], [0.0] * 6),
    ]
    score_exprs = (f"score AS {column}" for column in holdout.HOLDOUT_MODELS.values())
    monthly_df = spark.createDataFrame(rows, ["customer_id", "has_product", "score"])
    ranks_df = holdout.holdout_ranks(
        monthly_df.selectExpr(
            "* EXCEPT (score)", "'2026-06' AS month_period", *score_exprs
        )
    )
    assert [(row.customer_id, row.target_rank) for row in ranks_df.collect()] == [
        (1, 4)
    ] * 5
    metrics = {
        row.metric: row.metric_value
        for row in holdout.holdout_metrics(ranks_df).collect()
    }
    assert (metrics["hit_rate_at_3"], metrics["hit_rate_at_5"], metrics["mrr"]) == (
        0,
        1,
        0.25,
    )


def test_all_ten_cluster_names_at_their_thresholds(spark):
    profiles = {
        "HNI / wealth-oriented": {
            "top_persona": "HNI_Investor",
            "mf_holding_rate": 0.30,
            "avg_age": 25.0,
        },
        "High-income premium": {
            "avg_monthly_income_proxy": 400_000.0,
            "mf_holding_rate": 0.29,
        },
        "Young digitally active / credit-ready": {
            "avg_age": 30.0,
            "cc_holding_rate": 0.40,
        },
        "Young digitally active": {
            "avg_age": 30.0,
            "cc_holding_rate": 0.39,
            "avg_days_since_last_login": 99.0,
        },
        "Dormant / low digital activity": {
            "avg_age": 30.1,
            "avg_days_since_last_login": 70.0,
            "rd_holding_rate": 1.0,
        },
        "Mature savings / RD-oriented": {
            "rd_holding_rate": 0.30,
            "cc_holding_rate": 1.0,
        },
        "Credit-card-heavy engaged": {
            "rd_holding_rate": 0.29,
            "cc_holding_rate": 0.50,
            "pl_holding_rate": 1.0,
        },
        "Personal-loan opportunity": {
            "cc_holding_rate": 0.49,
            "pl_holding_rate": 0.22,
            "top_persona": "Value",
        },
        "Family / value-seeker": {
            "pl_holding_rate": 0.21,
            "top_lifestage": "Young_Family",
        },
        "General mixed customer": {
            "avg_digital_days_since_last_login": 69.0,
            "avg_days_since_last_login": 99.0,
        },
    }
    mean_features = (
        "age",
        "monthly_income_proxy",
        "days_since_last_login",
        "digital_days_since_last_login",
    )
    columns = [f"avg_{name} double" for name in mean_features] + [
        f"{name} double" for name in RATE_COLUMNS.values()
    ]
    columns += [
        f"top_{name} string" for name in ("persona", "lifestage", "income_band")
    ]
    named_df = cluster_report.with_cluster_name(
        spark.createDataFrame(list(profiles.values()), ", ".join(columns))
    )
    assert [row.cluster_name for row in named_df.collect()] == [
        f"{name} segment" for name in profiles
    ]
