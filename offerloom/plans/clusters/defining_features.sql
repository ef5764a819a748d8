-- uses: cluster_exact_values, numeric_cells, flag_cells, text_cells
WITH overall AS (
    SELECT feature, NULL AS top_value, avg(x) AS overall_value, coalesce(nullif(stddev_samp(x), 0), 1) AS scale
    FROM numeric_cells GROUP BY feature
    UNION ALL SELECT product_code, NULL, avg(has_product), 1 FROM flag_cells GROUP BY product_code
    UNION ALL SELECT column_name, level, count(*) / sum(count(*)) OVER (PARTITION BY column_name), 1
              FROM text_cells GROUP BY column_name, level
), compared AS (
    SELECT macro_cluster,
           CASE c.feature_type WHEN 'numeric' THEN c.feature
                               WHEN 'categorical' THEN c.feature || ' = ' || c.top_value
                               ELSE c.feature || ' holding rate' END AS feature,
           replace(c.feature_type, '_rate', '') AS feature_type,
           coalesce(mean_value, top_share) AS cluster_value, overall_value,
           cluster_value - overall_value AS difference, abs(difference) / scale AS ranking_value
    FROM cluster_exact_values c
    JOIN overall o ON o.feature = c.feature AND o.top_value IS NOT DISTINCT FROM c.top_value
)
SELECT *,
       CASE WHEN feature_type = 'categorical'
            THEN if(round(difference, 9) > 0, 'more common than overall', 'less common than overall')
            ELSE if(round(difference, 9) > 0, 'higher than overall', 'lower than overall') END AS direction,
       row_number() OVER (PARTITION BY macro_cluster ORDER BY round(ranking_value, 9) DESC NULLS LAST, feature)::INT
           AS feature_rank
FROM compared
