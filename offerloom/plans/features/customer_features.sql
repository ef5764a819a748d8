-- uses: category_cells, lookup_codes
WITH profiles AS (
    SELECT * FROM customer_demographics
    WHERE customer_id IS NOT NULL AND regexp_full_match(month_period, '[0-9]{4}-(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_period ORDER BY row_no) = 1
), ledger AS (
    SELECT * FROM transaction_aggregates
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_period ORDER BY row_no) = 1
), logins AS (
    SELECT *, strftime(date_of_login, '%Y-%m') AS month_period FROM digital_login
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_period ORDER BY row_no) = 1
), coded AS (
    SELECT row_no, map_from_entries(list((column_name, lookup_code))) AS codes
    FROM category_cells JOIN lookup_codes USING (column_name, column_value)
    GROUP BY row_no
)
SELECT customer_id, month_period,
       CASE WHEN isfinite(d.age) THEN d.age END AS age,
       CASE WHEN isfinite(d.risk_profile_score) THEN d.risk_profile_score END AS risk_profile_score,
       CASE WHEN isfinite(d.monthly_income_proxy) THEN d.monthly_income_proxy END AS monthly_income_proxy,
       CASE WHEN isfinite(d.days_since_last_login) THEN d.days_since_last_login END AS days_since_last_login,
       CASE WHEN isfinite(d.campaign_exposure_count_90d) THEN d.campaign_exposure_count_90d END AS campaign_exposure_count_90d,
       CASE WHEN isfinite(d.products_ignored_count_90d) THEN d.products_ignored_count_90d END AS products_ignored_count_90d,
       CASE WHEN isfinite(d.total_active_products) THEN d.total_active_products END AS total_active_products,
       gender, occupation, tier_map, persona, lifestage, income_band, preferred_channel,
       codes['gender'] AS gender_code,
       codes['constitution_flag'] AS constitution_flag_code,
       codes['occupation'] AS occupation_code,
       codes['occ_desc'] AS occ_desc_code,
       codes['city'] AS city_code,
       codes['tier_map'] AS tier_map_code,
       codes['persona'] AS persona_code,
       codes['lifestage'] AS lifestage_code,
       codes['macro_cluster_persona'] AS macro_cluster_persona_code,
       codes['pref_lang'] AS pref_lang_code,
       codes['state_name'] AS state_name_code,
       codes['address_type'] AS address_type_code,
       codes['cust_health'] AS cust_health_code,
       codes['marital_status'] AS marital_status_code,
       codes['income_band'] AS income_band_code,
       codes['preferred_channel'] AS preferred_channel_code,
       codes['last_product_shown'] AS last_product_shown_code,
       CASE WHEN isfinite(t.average_ticket_size) THEN t.average_ticket_size END AS average_ticket_size,
       CASE WHEN isfinite(t.total_txn_count) THEN t.total_txn_count END AS total_txn_count,
       CASE WHEN isfinite(t.total_credit_amount) THEN t.total_credit_amount END AS total_credit_amount,
       CASE WHEN isfinite(t.total_debit_amount) THEN t.total_debit_amount END AS total_debit_amount,
       CASE WHEN isfinite(t.upi_txn_count) THEN t.upi_txn_count END AS upi_txn_count,
       CASE WHEN isfinite(t.avg_monthly_balance_proxy) THEN t.avg_monthly_balance_proxy END AS avg_monthly_balance_proxy,
       mcc_diversity_count, days_since_last_txn, salary_credit_flag, high_value_txn_flag, most_common_channel,
       login_count_30d, login_count_90d, preferred_login_hour, last_app_version, device_os
FROM profiles d
JOIN coded USING (row_no)
LEFT JOIN ledger t USING (customer_id, month_period)
LEFT JOIN logins USING (customer_id, month_period)
