-- uses: feature_caps
WITH treated AS (
    SELECT feature, unnest(['iqr', 'quantile', 'none']) AS outlier_method, feature_group, imputed_value AS x,
           unnest([iqr_low, quantile_low, NULL]) AS lower_cap, unnest([iqr_high, quantile_high, NULL]) AS upper_cap
    FROM feature_caps
)
SELECT feature, outlier_method, feature_group, lower_cap, upper_cap,
       count(*) FILTER (lower_cap - x > 0.000001) AS capped_low,
       count(*) FILTER (x - upper_cap > 0.000001) AS capped_high,
       min(x) AS min_before, max(x) AS max_before,
       min(least(greatest(x, lower_cap), upper_cap)) AS min_after,
       max(least(greatest(x, lower_cap), upper_cap)) AS max_after
FROM treated
GROUP BY ALL
