-- uses: propensity_long, holdings_long, txn_product_features, click_product_features
-- uses: customer_features, scored_products
SELECT customer_id, month_period, product_code, propensity_score,
       coalesce(product_count, 0) AS product_count,
       coalesce(has_product, 0) AS has_product,
       coalesce(product_txn_count, 0) AS product_txn_count,
       coalesce(product_txn_amount_sum, 0) AS product_txn_amount_sum,
       coalesce(product_txn_amount_avg, 0) AS product_txn_amount_avg,
       coalesce(product_credit_txn_count, 0) AS product_credit_txn_count,
       coalesce(product_debit_txn_count, 0) AS product_debit_txn_count,
       coalesce(product_salary_txn_count, 0) AS product_salary_txn_count,
       coalesce(product_recurring_txn_count, 0) AS product_recurring_txn_count,
       coalesce(product_mobile_app_txn_count, 0) AS product_mobile_app_txn_count,
       coalesce(product_unique_channels, 0) AS product_unique_channels,
       coalesce(product_unique_txn_categories, 0) AS product_unique_txn_categories,
       coalesce(click_count, 0) AS click_count,
       coalesce(avg_funnel_depth, 0) AS avg_funnel_depth,
       coalesce(max_funnel_depth, 0) AS max_funnel_depth,
       coalesce(total_time_on_page_seconds, 0) AS total_time_on_page_seconds,
       coalesce(cta_click_count, 0) AS cta_click_count,
       coalesce(application_started_count, 0) AS application_started_count,
       coalesce(booking_completed_count, 0) AS booking_completed_count,
       coalesce(product_shown_before_count, 0) AS product_shown_before_count,
       coalesce(age, 0) AS age,
       coalesce(risk_profile_score, 0) AS risk_profile_score,
       coalesce(monthly_income_proxy, 0) AS monthly_income_proxy,
       coalesce(campaign_exposure_count_90d, 0) AS campaign_exposure_count_90d,
       coalesce(total_txn_count, 0) AS total_txn_count,
       coalesce(avg_monthly_balance_proxy, 0) AS avg_monthly_balance_proxy,
       coalesce(login_count_30d, 0) AS login_count_30d,
       salary_credit_flag, occupation, tier_map, persona, lifestage, persona_code, income_band_code, lifestage_code,
       coalesce(product_name, standard_name) AS product_name,
       product_family, product_category, digital_journey_available, typical_customer_segment
FROM propensity_long
JOIN scored_products USING (product_code)
LEFT JOIN holdings_long USING (customer_id, month_period, product_code)
LEFT JOIN txn_product_features USING (customer_id, month_period, product_code)
LEFT JOIN click_product_features USING (customer_id, month_period, product_code)
LEFT JOIN customer_features USING (customer_id, month_period)
LEFT JOIN product_metadata USING (product_code)
