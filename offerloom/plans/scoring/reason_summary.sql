-- uses: hybrid_top_n
SELECT recommendation_reason, count(*) AS recommendation_count FROM hybrid_top_n GROUP BY ALL
