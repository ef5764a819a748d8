-- uses: cluster_members, numeric_cells, flag_cells, text_cells
WITH numbers AS (
    SELECT macro_cluster, feature, 'numeric' AS feature_type, x
    FROM numeric_cells JOIN cluster_members USING (customer_id)
    UNION ALL SELECT macro_cluster, product_code, 'product_holding_rate', has_product FROM flag_cells
), levels AS (
    SELECT macro_cluster, column_name AS feature, level, count(*) AS n
    FROM text_cells JOIN cluster_members USING (customer_id)
    WHERE column_name IN ('persona', 'lifestage', 'income_band', 'tier_map', 'occupation', 'occ_desc',
                          'preferred_channel', 'gender', 'city', 'constitution_flag')
    GROUP BY ALL
)
SELECT macro_cluster, feature, feature_type, avg(x) AS mean_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numbers
GROUP BY ALL
UNION ALL BY NAME
SELECT macro_cluster, feature, 'categorical' AS feature_type, level AS top_value,
       n / sum(n) OVER (PARTITION BY macro_cluster, feature) AS top_share
FROM levels
QUALIFY row_number() OVER (PARTITION BY macro_cluster, feature ORDER BY n DESC, level) = 1
