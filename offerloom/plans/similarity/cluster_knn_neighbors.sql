-- uses: dense_vectors, cluster_reference_sample
WITH members AS (
    SELECT *, sqrt(list_dot_product(capped, capped)) AS norm FROM dense_vectors
), pairs AS (
    SELECT a.customer_id, a.macro_cluster, b.customer_id AS neighbor_id,
           coalesce(list_dot_product(a.capped, b.capped) / nullif(a.norm * b.norm, 0), 0) AS cosine
    FROM members a JOIN members b ON a.macro_cluster = b.macro_cluster AND a.customer_id != b.customer_id
    WHERE b.customer_id IN (SELECT customer_id FROM cluster_reference_sample WHERE reference_limit = 10000)
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT AS neighbor_rank,
       macro_cluster, neighbor_id, greatest(cosine, 0) AS similarity
FROM pairs
QUALIFY neighbor_rank <= 50
