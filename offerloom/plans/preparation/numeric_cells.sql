-- uses: customer_snapshot
SELECT customer_id, feature, x,
       CASE WHEN starts_with(feature, 'digital_') THEN 'digital_behavior'
            WHEN starts_with(feature, 'txn_') THEN 'transaction_behavior'
            ELSE 'customer_numeric_profile' END AS feature_group,
       if(feature_group = 'customer_numeric_profile', 0.25, 0.10)::DOUBLE AS group_weight
FROM customer_snapshot UNPIVOT INCLUDE NULLS (x FOR feature IN (
    age, risk_profile_score, monthly_income_proxy, days_since_last_login, campaign_exposure_count_90d,
    products_ignored_count_90d, COLUMNS('^(digital|txn)_')))
