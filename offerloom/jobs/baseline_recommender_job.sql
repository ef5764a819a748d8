-- uses: baseline_scores, scored_products
SELECT customer_id, month_period,
       row_number() OVER (PARTITION BY customer_id, month_period
                          ORDER BY round(recommendation_score, 9) DESC, catalog_place)::INT AS recommendation_rank,
       product_code, coalesce(product_name, standard_name) AS product_name, recommendation_score, propensity_score,
       digital_intent_score, transaction_interest_score, profile_fit_score, recommendation_reason
FROM baseline_scores JOIN scored_products USING (product_code) LEFT JOIN product_metadata USING (product_code)
WHERE has_product = 0
QUALIFY recommendation_rank <= 3
