-- uses: capped_features, feature_selection, flag_cells, text_cells
SELECT customer_id, feature, feature_group,
       if(min(iqr_value) OVER w = max(iqr_value) OVER w, 0,
          (iqr_value - avg(iqr_value) OVER w) / stddev_pop(iqr_value) OVER w) * sqrt(group_weight) AS capped_value,
       if(min(imputed_value) OVER w = max(imputed_value) OVER w, 0,
          (imputed_value - avg(imputed_value) OVER w) / stddev_pop(imputed_value) OVER w) * sqrt(group_weight)
           AS uncapped_value
FROM capped_features JOIN feature_selection ON feature = column_name
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT customer_id, 'has_' || lower(product_code), 'product_holdings',
       has_product * sqrt(0.35), has_product * sqrt(0.35)
FROM flag_cells
UNION ALL
SELECT customer_id, column_name || '=' || level, feature_group, sqrt(group_weight), sqrt(group_weight)
FROM text_cells JOIN feature_selection USING (column_name)
WHERE is_selected
