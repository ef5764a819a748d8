-- uses: converted_products, holdings_long
WITH pairs AS (
    SELECT customer_id, product_code, count(*) AS report_count, min(conversion_date) AS first_date
    FROM converted_products GROUP BY ALL
)
SELECT customer_id, product_code, report_count, first_date,
       CASE WHEN NOT EXISTS (FROM customer_demographics d WHERE d.customer_id = pairs.customer_id) THEN 'unknown_customer'
            WHEN first_date IS NULL THEN 'undated'
            WHEN first_date NOT BETWEEN DATE '2026-07-01' AND DATE '2026-07-31' THEN 'outside_month'
            WHEN has_product IS NULL THEN 'no_holdings'
            WHEN has_product = 1 THEN 'already_held'
            ELSE 'new' END AS verdict
FROM pairs LEFT JOIN (FROM holdings_long WHERE month_period = '2026-06') USING (customer_id, product_code)
