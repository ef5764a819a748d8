-- uses: segment_members
SELECT month_period, segment_key, product_code,
       count(*) AS customer_count, sum(has_product)::BIGINT AS holder_count, avg(has_product) AS holding_rate
FROM segment_members
GROUP BY ALL
