-- uses: defining_features
WITH short_names (feature, short_name) AS (VALUES
    ('monthly_income_proxy', 'Monthly income'), ('risk_profile_score', 'Risk score'),
    ('days_since_last_login', 'Days since login'), ('campaign_exposure_count_90d', 'Campaign exposure'),
    ('products_ignored_count_90d', 'Products ignored'), ('digital_days_since_last_login', 'digital_Days since login'),
    ('digital_login_count_30d', '30D logins'), ('digital_login_count_90d', '90D logins'),
    ('txn_average_ticket_size', 'Avg ticket size'), ('txn_total_txn_count', 'Txn count'),
    ('txn_total_credit_amount', 'Credit amount'), ('txn_total_debit_amount', 'Debit amount'),
    ('txn_upi_txn_count', 'UPI count'), ('txn_mcc_diversity_count', 'MCC diversity'),
    ('txn_days_since_last_txn', 'Days since txn'), ('txn_avg_monthly_balance_proxy', 'txn_Avg balance')
), shown AS (
    SELECT *, [coalesce(if(feature_type = 'numeric',
                           format('{:,}', round_even(round(x, 9), 0)::HUGEINT),
                           printf('%.1f%%', round_even(round(x * 1e9) / 1e6, 0) / 10)), 'NA')
               FOR x IN [cluster_value, overall_value]] AS texts
    FROM defining_features LEFT JOIN short_names USING (feature)
    WHERE feature_rank <= 5
)
SELECT macro_cluster, feature_rank,
       coalesce(short_name, replace(feature, ' holding rate', ' holding'))
           || ': ' || texts[1] || ' vs overall ' || texts[2] || ' (' || direction || ')' AS differentiator
FROM shown
