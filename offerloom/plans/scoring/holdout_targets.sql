-- uses: scored_holdings
SELECT customer_id, month_period,
       arg_min(product_code, md5(concat_ws('|', customer_id, month_period, product_code))) AS target_product
FROM scored_holdings
WHERE has_product = 1
GROUP BY ALL
HAVING count(*) >= 2
