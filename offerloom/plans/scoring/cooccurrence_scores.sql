-- uses: scored_holdings, product_cooccurrence
WITH given_held AS (
    SELECT customer_id, candidate_product AS product_code, avg(conditional_probability) AS mean_probability
    FROM (SELECT DISTINCT customer_id, product_code AS context_product FROM scored_holdings WHERE has_product = 1)
    JOIN product_cooccurrence USING (context_product)
    GROUP BY ALL
), scores AS (
    SELECT customer_id, month_period, product_code,
           coalesce(mean_probability, avg(has_product) OVER (PARTITION BY product_code)) AS score
    FROM scored_holdings LEFT JOIN given_held USING (customer_id, product_code)
)
SELECT customer_id, month_period, product_code, score AS cooccurrence_score,
       coalesce((score - min(score) OVER w) / nullif(max(score) OVER w - min(score) OVER w, 0), 0)
           AS cooccurrence_score_norm
FROM scores
WINDOW w AS (PARTITION BY month_period)
