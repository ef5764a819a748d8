-- uses: scored_products
SELECT product_code, standard_name AS product_name,
       count(*) AS conversions, count(DISTINCT customer_id) AS unique_customers
FROM product_conversions JOIN scored_products
    ON regexp_replace(product_converted, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') = product_code
WHERE customer_id IS NOT NULL
GROUP BY ALL
