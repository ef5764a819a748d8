-- uses: scored_holdings, monthly_signals, profile_fit, segment_affinity, cooccurrence_scores
WITH signals AS (
    SELECT customer_id, month_period, product_code, has_product, coalesce(propensity_score, 0) AS propensity_score,
           digital_intent_score, transaction_interest_score, hybrid_fit AS profile_fit_score,
           segment_affinity_score_norm, cooccurrence_score_norm
    FROM scored_holdings
    JOIN monthly_signals USING (customer_id, month_period, product_code)
    JOIN profile_fit USING (customer_id, month_period, product_code)
    JOIN segment_affinity USING (customer_id, month_period, product_code)
    JOIN cooccurrence_scores USING (customer_id, month_period, product_code)
)
SELECT *,
       0.60 * propensity_score + 0.25 * digital_intent_score + 0.15 * transaction_interest_score AS digital_txn_score,
       0.40 * propensity_score + 0.20 * cooccurrence_score_norm + 0.15 * segment_affinity_score_norm
           + 0.10 * digital_intent_score + 0.10 * transaction_interest_score + 0.05 * profile_fit_score
           AS hybrid_raw_score,
       if(has_product = 1, 0, hybrid_raw_score) AS hybrid_score,
       if(has_product = 1, 'already held - excluded', coalesce(nullif(concat_ws('; ',
           CASE WHEN round(propensity_score, 9) >= 0.60 THEN 'high propensity'
                WHEN round(propensity_score, 9) >= 0.40 THEN 'medium propensity' END,
           CASE WHEN round(cooccurrence_score_norm, 9) >= 0.50 THEN 'similar to products already held' END,
           CASE WHEN round(segment_affinity_score_norm, 9) >= 0.50 THEN 'strong segment fit' END,
           CASE WHEN round(digital_intent_score, 9) >= 0.25 THEN 'recent digital product interest' END,
           CASE WHEN round(transaction_interest_score, 9) >= 0.20 THEN 'related transaction activity' END,
           CASE WHEN round(profile_fit_score, 9) >= 0.65 THEN 'customer profile fit' END
       ), ''), 'low/neutral signal')) AS recommendation_reason
FROM signals
