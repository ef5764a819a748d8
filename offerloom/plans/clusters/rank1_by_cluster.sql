-- uses: flag_cells, cluster_knn_top_n
SELECT macro_cluster, product_code, count(recommendation_rank) AS offer_count,
       offer_count / nullif(sum(offer_count) OVER (PARTITION BY macro_cluster), 0) AS offer_share,
       count(*) AS customer_count, avg(has_product) AS holding_rate
FROM flag_cells
LEFT JOIN (FROM cluster_knn_top_n WHERE recommendation_rank = 1) USING (customer_id, macro_cluster, product_code)
GROUP BY macro_cluster, product_code
