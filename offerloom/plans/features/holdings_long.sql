-- uses: dated_holdings
WITH first_rows AS (
    SELECT * FROM dated_holdings
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_period ORDER BY row_no) = 1
), counts AS (
    SELECT customer_id, month_period,
           unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF']) AS product_code,
           unnest([pl_count, cc_count, hl_count, sa_count, rd_count, mf_count]) AS accounts
    FROM first_rows
)
SELECT customer_id, month_period, product_code,
       CASE WHEN isfinite(accounts) THEN trunc(accounts)::BIGINT ELSE 0 END AS product_count,
       (product_count > 0)::INT AS has_product
FROM counts
