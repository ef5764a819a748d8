WITH trimmed AS (
    SELECT *, regexp_replace(product_linked, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS product_code,
           regexp_replace(txn_amount, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS amount_text
    FROM raw_transactions
    WHERE customer_id IS NOT NULL AND regexp_full_match(month_period, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(amount_text AS DOUBLE))
               THEN amount_text::DOUBLE ELSE 0 END AS amount
FROM trimmed
WHERE product_code IN ('PL', 'CC', 'HL', 'SA', 'RD', 'MF')
