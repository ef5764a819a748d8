-- uses: hybrid_scores, clean_conversions
WITH listed AS (
    SELECT product_code, customer_id, hybrid_score,
        coalesce(taken, 0) AS converted,
        row_number() OVER along AS list_rank,
        count(taken) OVER along AS conversions_reached,
        count(*) OVER whole AS size,
        nullif(count(taken) OVER whole, 0) AS conversions
    FROM hybrid_scores LEFT JOIN (SELECT *, 1 AS taken FROM clean_conversions) USING (customer_id, product_code)
    WHERE month_period = '2026-06' AND has_product = 0
    WINDOW whole AS (PARTITION BY product_code),
        along AS (PARTITION BY product_code ORDER BY round(hybrid_score * 1e9) DESC, customer_id)
)
SELECT product_code, customer_id, hybrid_score, list_rank,
    (1 + 10 * (list_rank - 1) // size)::INT AS decile, converted, conversions_reached,
    conversions_reached / conversions AS captured_share,
    captured_share / (list_rank / size) AS lift
FROM listed
