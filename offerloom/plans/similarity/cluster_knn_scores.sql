-- uses: cluster_knn_neighbors, flag_cells
WITH votes AS (
    SELECT n.customer_id, product_code, sum(similarity * has_product) / nullif(sum(similarity), 0) AS vote,
           sum(has_product) AS support, avg(similarity) AS mean_similarity, max(similarity) AS best_similarity
    FROM cluster_knn_neighbors n JOIN flag_cells f ON f.customer_id = n.neighbor_id
    GROUP BY n.customer_id, product_code
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY macro_cluster, product_code) AS cluster_size FROM flag_cells
)
SELECT customer_id, product_code, macro_cluster, has_product,
       if(has_product = 1, 0, coalesce(vote, 0)) AS knn_score, coalesce(support, 0)::INT AS neighbor_support,
       coalesce(mean_similarity, 0) AS avg_similarity, coalesce(best_similarity, 0) AS top_similarity,
       least(cluster_size - 1, 50)::INT AS neighbors_available, least(cluster_size, 10000) AS reference_size,
       cluster_size, cluster_size > 10000 AS is_sampled
FROM sized LEFT JOIN votes USING (customer_id, product_code)
