-- uses: clean_conversions, cluster_knn_top_n
SELECT customer_id, product_code, recommendation_rank AS place
FROM clean_conversions LEFT JOIN cluster_knn_top_n USING (customer_id, product_code)
