-- uses: customer_snapshot, weighted_feature_matrix
SELECT customer_id, coalesce(any_value(macro_cluster_persona), 'Missing') AS macro_cluster,
       list(coalesce(capped_value, 0) ORDER BY feature) AS capped,
       list(coalesce(uncapped_value, 0) ORDER BY feature) AS uncapped
FROM (SELECT customer_id, macro_cluster_persona,
             unnest((SELECT list(DISTINCT feature) FROM weighted_feature_matrix)) AS feature
      FROM customer_snapshot)
LEFT JOIN weighted_feature_matrix USING (customer_id, feature)
GROUP BY customer_id
