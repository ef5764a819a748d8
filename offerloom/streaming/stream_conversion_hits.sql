-- uses: converted_products, hybrid_top_n
SELECT coalesce(strftime(first_date, '%Y-%m-%d'), 'unknown') AS conversion_day, count(*) AS conversions,
       count(*) FILTER (recommendation_rank = 1) AS hits_at_1, count(recommendation_rank) AS hits_at_3
FROM (SELECT customer_id, product_code, min(conversion_date) AS first_date FROM converted_products GROUP BY ALL)
LEFT JOIN (FROM hybrid_top_n WHERE month_period = '2026-06') USING (customer_id, product_code)
GROUP BY ALL
