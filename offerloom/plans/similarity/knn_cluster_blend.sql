-- uses: knn_scores, flag_cells
WITH rated AS (
    SELECT *, avg(has_product) OVER (PARTITION BY macro_cluster, product_code) AS cluster_score
    FROM knn_scores JOIN flag_cells USING (customer_id, product_code, has_product)
), models AS (
    SELECT *, unnest(['knn', 'cluster', 'blended']) AS model_name,
           unnest([knn_score, cluster_score, 0.70 * knn_score + 0.30 * cluster_score]) AS recommendation_score
    FROM rated
    WHERE has_product = 0
)
SELECT model_name, customer_id,
       row_number() OVER (PARTITION BY model_name, customer_id
                          ORDER BY round(recommendation_score, 9) DESC, catalog_place)::INT AS recommendation_rank,
       macro_cluster, product_code, recommendation_score
FROM models
QUALIFY recommendation_rank <= 3
