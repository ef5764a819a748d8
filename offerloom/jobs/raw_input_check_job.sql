WITH sizes (subject, row_count, column_count) AS (
    SELECT 'customer_demographics', count(*), (SELECT count(*) FROM (DESCRIBE customer_demographics))
              FROM customer_demographics
    UNION ALL SELECT 'product_propensity', count(*), (SELECT count(*) FROM (DESCRIBE product_propensity))
              FROM product_propensity
    UNION ALL SELECT 'product_holdings', count(*), (SELECT count(*) FROM (DESCRIBE product_holdings))
              FROM product_holdings
    UNION ALL SELECT 'transaction_aggregates', count(*), (SELECT count(*) FROM (DESCRIBE transaction_aggregates))
              FROM transaction_aggregates
    UNION ALL SELECT 'digital_login', count(*), (SELECT count(*) FROM (DESCRIBE digital_login))
              FROM digital_login
    UNION ALL SELECT 'raw_transactions', count(*), (SELECT count(*) FROM (DESCRIBE raw_transactions))
              FROM raw_transactions
    UNION ALL SELECT 'digital_clicks', count(*), (SELECT count(*) FROM (DESCRIBE digital_clicks))
              FROM digital_clicks
    UNION ALL SELECT 'product_conversions', count(*), (SELECT count(*) FROM (DESCRIBE product_conversions))
              FROM product_conversions
    UNION ALL SELECT 'product_metadata', count(*), (SELECT count(*) FROM (DESCRIBE product_metadata))
              FROM product_metadata
), seen (subject, customer_id) AS (
    SELECT 'product_propensity', customer_id FROM (SELECT 1) LEFT JOIN product_propensity ON true
    UNION SELECT 'product_holdings', customer_id FROM (SELECT 1) LEFT JOIN product_holdings ON true
    UNION SELECT 'transaction_aggregates', customer_id FROM (SELECT 1) LEFT JOIN transaction_aggregates ON true
    UNION SELECT 'digital_login', customer_id FROM (SELECT 1) LEFT JOIN digital_login ON true
    UNION SELECT 'raw_transactions', customer_id FROM (SELECT 1) LEFT JOIN raw_transactions ON true
    UNION SELECT 'digital_clicks', customer_id FROM (SELECT 1) LEFT JOIN digital_clicks ON true
), counts AS (
    SELECT unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF']) AS subject, row_no,
           nullif(unnest([pl_count, cc_count, hl_count, sa_count, rd_count, mf_count]), 'NaN') AS x
    FROM (SELECT 1) LEFT JOIN product_holdings ON true
), propensities AS (
    SELECT unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF']) AS subject,
           nullif(unnest([pl_p, cc_p, hl_p, sa_p, rd_p, mf_p]), 'NaN') AS x
    FROM (SELECT 1) LEFT JOIN product_propensity ON true
), findings (check_name, subject, check_value) AS (
    SELECT 'rows', subject, row_count::DOUBLE FROM sizes
    UNION ALL SELECT 'columns', subject, column_count FROM sizes
    UNION ALL SELECT 'unique_customers', subject, count(customer_id) FROM seen GROUP BY subject
    UNION ALL SELECT 'orphan_customers', subject, count(customer_id) FILTER (
                  NOT EXISTS (FROM customer_demographics d WHERE d.customer_id = seen.customer_id))
              FROM seen GROUP BY subject
    UNION ALL SELECT 'holding_rate', subject, count(*) FILTER (x > 0) / nullif(count(row_no), 0)
              FROM counts GROUP BY subject
    UNION ALL SELECT 'propensity_min', subject, min(x) FROM propensities GROUP BY subject
    UNION ALL SELECT 'propensity_max', subject, max(x) FROM propensities GROUP BY subject
    UNION ALL SELECT 'propensity_outside', subject, count(*) FILTER (x < 0 OR x > 1) FROM propensities GROUP BY subject
), judged AS (
    SELECT *, CASE WHEN check_name IN ('orphan_customers', 'propensity_outside')
                   THEN if(check_value = 0, 'PASS', 'WARN') END AS status
    FROM findings
)
SELECT * FROM judged
UNION ALL
SELECT 'readiness', 'all', count(*), if(count(*) = 0, 'PASS', 'WARN') FROM judged WHERE status = 'WARN'
