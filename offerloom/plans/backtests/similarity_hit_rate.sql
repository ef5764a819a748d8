-- uses: reported_conversions, knn_cluster_blend
WITH judged AS (
    SELECT *, coalesce(recommendation_rank, 'inf'::DOUBLE) AS place
    FROM (SELECT *, unnest(['knn', 'cluster', 'blended']) AS model_name FROM reported_conversions)
    LEFT JOIN knn_cluster_blend USING (model_name, customer_id, product_code)
)
SELECT model_name, count(customer_id) AS evaluated_conversions, count(DISTINCT customer_id) AS converted_customers,
       avg((place <= 1)::INT) AS hit_rate_at_1, avg((place <= 3)::INT) AS hit_rate_at_3, avg(1 / place) AS mrr,
       avg(recommendation_rank) AS avg_rank_if_hit
FROM (SELECT unnest(['knn', 'cluster', 'blended']) AS model_name) LEFT JOIN judged USING (model_name)
GROUP BY model_name
