-- uses: scored_holdings, baseline_signals, profile_fit
SELECT customer_id, month_period, product_code, has_product, propensity_score,
       digital_intent_score, transaction_interest_score, customer_activity_score, baseline_fit AS profile_fit_score,
       0.50 * coalesce(propensity_score, 0) + 0.20 * digital_intent_score + 0.15 * transaction_interest_score
           + 0.10 * baseline_fit + 0.05 * customer_activity_score AS raw_score,
       if(has_product = 1, 0, raw_score) AS recommendation_score,
       if(has_product = 1, 'already held - excluded from recommendation ranking', coalesce(nullif(concat_ws('; ',
           CASE WHEN round(propensity_score, 9) >= 0.65 THEN 'high propensity'
                WHEN round(propensity_score, 9) >= 0.45 THEN 'medium propensity' END,
           CASE WHEN round(digital_intent_score, 9) >= 0.25 THEN 'recent digital intent' END,
           CASE WHEN round(transaction_interest_score, 9) >= 0.20 THEN 'related transaction activity' END,
           CASE WHEN round(baseline_fit, 9) >= 0.65 THEN 'customer profile fit' END,
           CASE WHEN round(customer_activity_score, 9) >= 0.40 THEN 'active customer' END
       ), ''), 'low/neutral signal')) AS recommendation_reason
FROM scored_holdings
JOIN baseline_signals USING (customer_id, month_period, product_code)
JOIN profile_fit USING (customer_id, month_period, product_code)
