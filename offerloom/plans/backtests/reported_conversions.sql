SELECT DISTINCT customer_id, product_converted AS product_code
FROM product_conversions
WHERE customer_id IS NOT NULL AND product_converted IS NOT NULL
