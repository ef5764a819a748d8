-- uses: numeric_cells, text_cells, scored_products
SELECT column_name, 'customer_categorical_profile' AS feature_group, 0.20::DOUBLE AS group_weight,
       count(DISTINCT written) AS distinct_levels, distinct_levels BETWEEN 2 AND 40 AS is_selected,
       if(is_selected, count(DISTINCT level), 0)::INT AS feature_count
FROM text_cells
GROUP BY column_name
UNION ALL SELECT DISTINCT feature, feature_group, group_weight, NULL, true, 1 FROM numeric_cells
UNION ALL SELECT 'has_' || lower(product_code), 'product_holdings', 0.35, NULL, true, 1 FROM scored_products
