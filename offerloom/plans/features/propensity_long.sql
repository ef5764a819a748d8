WITH first_rows AS (
    SELECT * FROM product_propensity
    WHERE customer_id IS NOT NULL AND regexp_full_match(month_period, '[0-9]{4}-(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_period ORDER BY row_no) = 1
), scores AS (
    SELECT customer_id, month_period,
           unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF']) AS product_code,
           unnest([pl_p, cc_p, hl_p, sa_p, rd_p, mf_p]) AS score
    FROM first_rows
)
SELECT customer_id, month_period, product_code, CASE WHEN isfinite(score) THEN score END AS propensity_score
FROM scores
