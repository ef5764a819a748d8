-- uses: cluster_exact_values
SELECT macro_cluster, feature, min_value, p50 AS median_value, max_value
FROM cluster_exact_values
WHERE feature IN ('age', 'monthly_income_proxy', 'risk_profile_score', 'days_since_last_login')
