-- uses: propensity_long, hybrid_top_n
SELECT month_period, product_code, count(recommendation_rank) AS recommendation_count
FROM (SELECT DISTINCT month_period, product_code FROM propensity_long)
LEFT JOIN hybrid_top_n USING (month_period, product_code)
GROUP BY ALL
