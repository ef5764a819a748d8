-- uses: numeric_cells
WITH summary AS (
    SELECT feature, count(x) AS value_count, min(x) AS min_value, quantile_cont(x, 0.25) AS p25, median(x) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
           p25 - 1.5 * (p75 - p25) AS lower_cap, p75 + 1.5 * (p75 - p25) AS upper_cap
    FROM numeric_cells
    WHERE x IS NOT NULL
    GROUP BY feature
), counts AS (
    SELECT feature, count(*) FILTER (lower_cap - x > 0.000001) AS low_outliers,
           count(*) FILTER (x - upper_cap > 0.000001) AS high_outliers
    FROM numeric_cells JOIN summary USING (feature)
    GROUP BY feature
)
SELECT *, low_outliers + high_outliers AS total_outliers FROM summary JOIN counts USING (feature)
