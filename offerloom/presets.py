"""Business rules: signal weights, profile fit rules, explanation labels and cluster names."""

# Weights of the min-max scaled features within each behavioural signal.
DIGITAL_INTENT_WEIGHTS = {
    "click_count": 0.30,
    "max_funnel_depth": 0.25,
    "total_time_on_page_seconds": 0.20,
    "cta_click_count": 0.15,
    "application_started_count": 0.10,
}
TRANSACTION_INTEREST_WEIGHTS = {
    "product_txn_count": 0.45,
    "product_txn_amount_sum": 0.35,
    "product_unique_txn_categories": 0.20,
}
CUSTOMER_ACTIVITY_WEIGHTS = {
    "login_count_30d": 0.50,
    "total_txn_count": 0.30,
    "campaign_exposure_count_90d": 0.20,
}

# Weights of the signals within each blended score.
BASELINE_BLEND_WEIGHTS = {
    "propensity_score": 0.50,
    "digital_intent_score": 0.20,
    "transaction_interest_score": 0.15,
    "profile_fit_score": 0.10,
    "customer_activity_score": 0.05,
}
DIGITAL_TXN_BLEND_WEIGHTS = {
    "propensity_score": 0.60,
    "digital_intent_score": 0.25,
    "transaction_interest_score": 0.15,
}
HYBRID_BLEND_WEIGHTS = {
    "propensity_score": 0.40,
    "cooccurrence_score_norm": 0.20,
    "segment_affinity_score_norm": 0.15,
    "digital_intent_score": 0.10,
    "transaction_interest_score": 0.10,
    "profile_fit_score": 0.05,
}

# Profile fit score, in hundredths: each product gets the base points plus the points of every matching
# rule. A rule is (SQL condition, baseline preset points, hybrid preset points).
FIT_PRESETS = ("baseline", "hybrid")
FIT_BASE_POINTS = 30
FIT_RULES = {
    "PL": [
        ("age BETWEEN 24 AND 55", 20, 20),
        ("salary_credit_flag IN ('Y', 'y') OR occupation ILIKE '%sal%'", 20, 20),
        ("monthly_income_proxy >= 50000", 15, 15),
        ("total_txn_count >= 10", 15, 10),
    ],
    "CC": [
        ("age BETWEEN 21 AND 60", 20, 20),
        ("monthly_income_proxy >= 40000", 20, 20),
        ("total_txn_count >= 15", 15, 15),
        ("tier_map ILIKE '%metro%'", 10, 10),
    ],
    "HL": [
        ("age BETWEEN 28 AND 60", 20, 20),
        ("monthly_income_proxy >= 100000", 25, 25),
        ("lifestage ILIKE '%married%'", 15, 15),
        ("avg_monthly_balance_proxy >= 200000", 10, 10),
    ],
    "SA": [
        ("true", 30, 30),
        ("total_txn_count >= 3", 15, 10),
        ("avg_monthly_balance_proxy >= 10000", 10, 10),
    ],
    "RD": [
        ("age >= 30", 20, 20),
        ("persona ILIKE '%conservative%' OR persona ILIKE '%planner%'", 15, 15),
        ("avg_monthly_balance_proxy >= 50000", 15, 15),
        ("monthly_income_proxy >= 30000", 10, 10),
    ],
    "MF": [
        ("monthly_income_proxy >= 75000", 20, 20),
        ("risk_profile_score >= 650", 20, 20),
        ("persona ILIKE '%invest%' OR persona ILIKE '%affluent%'", 15, 15),
        ("age BETWEEN 25 AND 60", 10, 10),
    ],
}

# Explanation labels, in output order. Each signal uses the label of the highest threshold it meets.
NEUTRAL_REASON = "low/neutral signal"
BASELINE_HELD_REASON = "already held - excluded from recommendation ranking"
BASELINE_REASONS = {
    "propensity_score": {0.65: "high propensity", 0.45: "medium propensity"},
    "digital_intent_score": {0.25: "recent digital intent"},
    "transaction_interest_score": {0.20: "related transaction activity"},
    "profile_fit_score": {0.65: "customer profile fit"},
    "customer_activity_score": {0.40: "active customer"},
}
HELD_REASON = "already held - excluded"
HYBRID_REASONS = {
    "propensity_score": {0.60: "high propensity", 0.40: "medium propensity"},
    "cooccurrence_score_norm": {0.50: "similar to products already held"},
    "segment_affinity_score_norm": {0.50: "strong segment fit"},
    "digital_intent_score": {0.25: "recent digital product interest"},
    "transaction_interest_score": {0.20: "related transaction activity"},
    "profile_fit_score": {0.65: "customer profile fit"},
}

# Input signals of the conversion model, mapped to their display names in explanations.
SIGNAL_NAMES = {
    "propensity_score": "propensity",
    "digital_intent_score": "digital intent",
    "transaction_interest_score": "transaction interest",
    "profile_fit_score": "profile fit",
    "segment_affinity_score_norm": "segment affinity",
    "cooccurrence_score_norm": "cooccurrence",
}
SIGNALS = tuple(SIGNAL_NAMES)

# Weight of each feature group in the customer vectors.
GROUP_WEIGHTS = {
    "product_holdings": 0.35,
    "customer_numeric_profile": 0.25,
    "customer_categorical_profile": 0.20,
    "digital_behavior": 0.10,
    "transaction_behavior": 0.10,
}

# Cluster naming rules, evaluated in order against each cluster's profile; the first match is used.
_WEALTHY_CONDITION = "(contains(top_income_band, 'HNI') OR contains(top_persona, 'HNI') OR income >= 400000)"
CLUSTER_NAMES = {
    "HNI / wealth-oriented segment": f"{_WEALTHY_CONDITION} AND mf_rate >= 0.30",
    "High-income premium segment": _WEALTHY_CONDITION,
    "Young digitally active / credit-ready segment": "age <= 30 AND cc_rate >= 0.40",
    "Young digitally active segment": "age <= 30",
    "Dormant / low digital activity segment": "days_since_login >= 70",
    "Mature savings / RD-oriented segment": "rd_rate >= 0.30",
    "Credit-card-heavy engaged segment": "cc_rate >= 0.50",
    "Personal-loan opportunity segment": "pl_rate >= 0.22",
    "Family / value-seeker segment": (
        "contains(top_persona, 'Value') OR contains(top_persona, 'Family') OR contains(top_lifestage, 'Family')"
    ),
    "General mixed customer segment": "true",
}

# Short feature names for reports.
SHORT_NAMES = {
    "monthly_income_proxy": "Monthly income",
    "risk_profile_score": "Risk score",
    "days_since_last_login": "Days since login",
    "campaign_exposure_count_90d": "Campaign exposure",
    "products_ignored_count_90d": "Products ignored",
    "digital_days_since_last_login": "digital_Days since login",
    "digital_login_count_30d": "30D logins",
    "digital_login_count_90d": "90D logins",
    "txn_average_ticket_size": "Avg ticket size",
    "txn_total_txn_count": "Txn count",
    "txn_total_credit_amount": "Credit amount",
    "txn_total_debit_amount": "Debit amount",
    "txn_upi_txn_count": "UPI count",
    "txn_mcc_diversity_count": "MCC diversity",
    "txn_days_since_last_txn": "Days since txn",
    "txn_avg_monthly_balance_proxy": "txn_Avg balance",
}
