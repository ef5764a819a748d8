-- uses: ranked_conversions
SELECT unnest(['hit_rate_at_1', 'hit_rate_at_2', 'hit_rate_at_3', 'mrr', 'avg_rank_if_hit']) AS metric,
       unnest([avg(if(place <= 1, 1, 0)), avg(if(place <= 2, 1, 0)), avg(if(place <= 3, 1, 0)),
               avg(coalesce(1 / place, 0)), avg(place)]) AS metric_value,
       count(*) AS evaluated_conversions, count(DISTINCT customer_id) AS converted_customers
FROM ranked_conversions
HAVING count(*) > 0
UNION ALL
SELECT 'evaluation_status', NULL, 0, 0 WHERE NOT EXISTS (FROM ranked_conversions)
