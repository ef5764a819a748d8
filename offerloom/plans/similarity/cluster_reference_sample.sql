-- uses: customer_snapshot
WITH members AS (
    SELECT unnest([10000, 100]) AS reference_limit, customer_id,
           coalesce(macro_cluster_persona, 'Missing') AS macro_cluster
    FROM customer_snapshot
)
SELECT *, count(*) OVER (PARTITION BY reference_limit, macro_cluster) AS cluster_size,
       cluster_size > reference_limit AS is_sampled
FROM members
QUALIFY row_number() OVER (PARTITION BY reference_limit, macro_cluster
                           ORDER BY md5('42|' || customer_id), customer_id) <= reference_limit
