-- uses: converted_products
SELECT DISTINCT customer_id, product_code FROM converted_products
