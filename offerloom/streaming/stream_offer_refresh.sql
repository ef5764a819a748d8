-- uses: hybrid_scores, clean_conversions
WITH candidates AS (
    SELECT customer_id, product_code, hybrid_score,
           row_number() OVER (PARTITION BY customer_id ORDER BY round(hybrid_score, 9) DESC, product_code)::INT
               AS original_rank
    FROM hybrid_scores
    WHERE month_period = '2026-06' AND has_product = 0
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY original_rank)::INT AS recommendation_rank,
       product_code, hybrid_score, original_rank
FROM candidates ANTI JOIN clean_conversions USING (customer_id, product_code)
QUALIFY recommendation_rank <= 3
