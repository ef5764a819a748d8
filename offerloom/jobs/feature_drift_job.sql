-- uses: customer_features, propensity_long
WITH months AS (
    SELECT month_period, count(*) AS size, min(month_period) OVER () AS baseline_month
    FROM customer_features GROUP BY month_period
), numbers AS (
    SELECT month_period, feature, x
    FROM (
        SELECT month_period, COLUMNS([
            'age', 'risk_profile_score', 'monthly_income_proxy', 'days_since_last_login',
            'campaign_exposure_count_90d', 'products_ignored_count_90d', 'total_active_products',
            'average_ticket_size', 'total_txn_count', 'total_credit_amount', 'total_debit_amount', 'upi_txn_count',
            'avg_monthly_balance_proxy', 'mcc_diversity_count', 'days_since_last_txn',
            'login_count_30d', 'login_count_90d', 'preferred_login_hour'
        ])::DOUBLE
        FROM customer_features
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE month_period)))
    UNION ALL
    SELECT month_period, lower(product_code) || '_p', propensity_score
    FROM (SELECT *, unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF']) AS product_code FROM customer_features)
    LEFT JOIN propensity_long USING (customer_id, month_period, product_code)
), texts AS (
    SELECT month_period, feature, bin
    FROM customer_features UNPIVOT INCLUDE NULLS (bin FOR feature IN (
        gender, occupation, tier_map, persona, lifestage, income_band, preferred_channel,
        salary_credit_flag, high_value_txn_flag, most_common_channel, last_app_version, device_os
    ))
), sorted AS (
    SELECT month_period, feature, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs FROM numbers GROUP BY ALL
), baselines AS (
    SELECT feature, xs AS base, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM sorted JOIN months USING (month_period) WHERE month_period = baseline_month
), shares AS (
    SELECT month_period, feature, bin, count(*) / any_value(size) AS share
    FROM (
        SELECT month_period, feature, if(x IS NULL, NULL, len([e FOR e IN edges IF e < x]))::VARCHAR AS bin
        FROM numbers JOIN baselines USING (feature)
        UNION ALL FROM texts
    ) JOIN months USING (month_period)
    GROUP BY ALL
), compared AS (
    SELECT later.month_period, feature, baseline_month, bin,
        sum(if(shares.month_period = baseline_month, 0, share)) AS a,
        sum(if(shares.month_period = baseline_month, share, 0)) AS b
    FROM months AS later JOIN shares ON shares.month_period IN (later.month_period, baseline_month)
    WHERE later.month_period > baseline_month
    GROUP BY ALL
), steps AS (
    SELECT month_period, feature, unnest(xs) AS x, 1 / len(xs) AS step
    FROM sorted JOIN baselines USING (feature) WHERE base IS NOT NULL
    UNION ALL
    SELECT month_period, feature, unnest(base), -1 / len(base)
    FROM sorted JOIN baselines USING (feature) WHERE xs IS NOT NULL
), distances AS (
    SELECT month_period, feature, max(abs(gap)) AS ks_distance
    FROM (SELECT *, sum(step) OVER (PARTITION BY month_period, feature ORDER BY x) AS gap FROM steps)
    GROUP BY ALL
)
SELECT month_period, feature, baseline_month,
    sum((greatest(a, 1e-4) - greatest(b, 1e-4)) * ln(greatest(a, 1e-4) / greatest(b, 1e-4))) AS psi,
    ks_distance,
    sum(if(bin IS NULL, a, 0)) AS missing_share,
    sum(if(bin IS NULL, b, 0)) AS baseline_missing_share,
    if(psi > 0.1, 'WARN', 'PASS') AS status
FROM compared LEFT JOIN distances USING (month_period, feature)
GROUP BY month_period, feature, baseline_month, ks_distance
