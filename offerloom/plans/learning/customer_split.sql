-- uses: conversion_labels
WITH customers AS (
    SELECT customer_id, max(converted) AS customer_converted FROM conversion_labels GROUP BY ALL
), strata AS (
    SELECT *, if(least(sum(customer_converted) OVER (), sum(1 - customer_converted) OVER ()) >= 2,
                 customer_converted, 0) AS stratum
    FROM customers
)
SELECT customer_id, customer_converted,
       if(row_number() OVER (PARTITION BY stratum ORDER BY md5('42|' || customer_id), customer_id)
              <= ceil(count(*) OVER (PARTITION BY stratum) / 4), 'test', 'train') AS split_name
FROM strata
