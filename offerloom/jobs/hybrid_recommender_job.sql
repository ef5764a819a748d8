-- uses: hybrid_top_n, hybrid_scores, scored_products
SELECT customer_id, month_period, recommendation_rank, product_code,
       coalesce(product_name, standard_name) AS product_name, s.hybrid_score, propensity_score, digital_intent_score,
       transaction_interest_score, profile_fit_score, segment_affinity_score_norm, cooccurrence_score_norm,
       s.recommendation_reason
FROM hybrid_top_n
JOIN hybrid_scores s USING (customer_id, month_period, product_code)
JOIN scored_products USING (product_code)
LEFT JOIN product_metadata USING (product_code)
