-- uses: segment_members, segment_product_rates
WITH scores AS (
    SELECT customer_id, month_period, product_code, segment_key,
           CASE WHEN customer_count > 1 THEN (holder_count - has_product) / (customer_count - 1)
                ELSE avg(has_product) OVER (PARTITION BY product_code) END AS score
    FROM segment_members JOIN segment_product_rates USING (month_period, segment_key, product_code)
)
SELECT customer_id, month_period, product_code, segment_key, score AS segment_affinity_score,
       coalesce((score - min(score) OVER w) / nullif(max(score) OVER w - min(score) OVER w, 0), 0)
           AS segment_affinity_score_norm
FROM scores
WINDOW w AS (PARTITION BY month_period)
