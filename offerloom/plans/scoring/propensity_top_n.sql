-- uses: scored_holdings
SELECT customer_id, month_period,
       row_number() OVER (PARTITION BY customer_id, month_period
                          ORDER BY round(coalesce(propensity_score, 0), 9) DESC, product_code)::INT
           AS recommendation_rank,
       product_code, coalesce(propensity_score, 0) AS propensity_score
FROM scored_holdings
WHERE has_product = 0
QUALIFY recommendation_rank <= 3
