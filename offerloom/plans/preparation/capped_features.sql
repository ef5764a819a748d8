-- uses: feature_caps
SELECT customer_id, feature, x IS NULL AS was_missing, imputed_value,
       least(greatest(imputed_value, iqr_low), iqr_high) AS iqr_value,
       least(greatest(imputed_value, quantile_low), quantile_high) AS quantile_value
FROM feature_caps
