-- uses: conversion_labels, customer_split
SELECT split_name, count(DISTINCT customer_id) AS customers, count(customer_id) AS row_count,
       count(*) FILTER (has_product = 0) AS eligible_rows, count(*) FILTER (converted = 1) AS positive_rows,
       avg(converted) FILTER (has_product = 0) AS eligible_positive_rate
FROM (VALUES ('train'), ('test')) sides (split_name)
LEFT JOIN customer_split USING (split_name)
LEFT JOIN conversion_labels USING (customer_id)
GROUP BY ALL
