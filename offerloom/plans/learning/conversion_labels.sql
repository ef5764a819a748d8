-- uses: scored_holdings
SELECT customer_id, product_code, has_product,
       EXISTS (FROM product_conversions c
               WHERE c.customer_id = s.customer_id
                 AND regexp_replace(product_converted, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') = s.product_code)::INT
           AS converted
FROM scored_holdings s
WHERE month_period = '2026-06'
