-- uses: customer_snapshot
SELECT customer_id, coalesce(macro_cluster_persona, 'Missing') AS macro_cluster FROM customer_snapshot
