-- uses: propensity_long, holdings_long
SELECT customer_id, month_period, product_code, propensity_score, coalesce(has_product, 0) AS has_product
FROM propensity_long LEFT JOIN holdings_long USING (customer_id, month_period, product_code)
