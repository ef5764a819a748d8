-- uses: scored_products
SELECT customer_id, product_code, conversion_date
FROM product_conversions JOIN scored_products
    ON upper(regexp_replace(product_converted, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'))
        IN (product_code, upper(standard_name))
WHERE customer_id IS NOT NULL
