-- uses: hybrid_scores
SELECT customer_id, month_period,
       row_number() OVER (PARTITION BY customer_id, month_period ORDER BY round(hybrid_score, 9) DESC, product_code)::INT
           AS recommendation_rank,
       product_code, hybrid_score, recommendation_reason
FROM hybrid_scores
WHERE has_product = 0
QUALIFY recommendation_rank <= 3
