-- uses: ranked_conversions
SELECT product_code, count(*) AS conversions, count(place) AS top_n_hits, top_n_hits / conversions AS top_n_hit_rate
FROM ranked_conversions
GROUP BY product_code
