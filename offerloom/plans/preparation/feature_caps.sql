-- uses: numeric_cells
WITH filled AS (
    SELECT *, coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS imputed_value FROM numeric_cells
)
SELECT *, quantile_cont(imputed_value, [0.01, 0.25, 0.75, 0.99]::DOUBLE[]) OVER (PARTITION BY feature) AS q,
       q[2] - 1.5 * (q[3] - q[2]) AS iqr_low, q[3] + 1.5 * (q[3] - q[2]) AS iqr_high,
       q[1] AS quantile_low, q[4] AS quantile_high
FROM filled
