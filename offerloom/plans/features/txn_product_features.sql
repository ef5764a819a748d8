-- uses: product_payments
SELECT customer_id, month_period, product_code,
       count(txn_id) AS product_txn_count,
       sum(amount) AS product_txn_amount_sum,
       avg(amount) AS product_txn_amount_avg,
       count(*) FILTER (upper(cr_de) = 'CR') AS product_credit_txn_count,
       count(*) FILTER (upper(cr_de) = 'DE') AS product_debit_txn_count,
       count(*) FILTER (upper(salary_flag) IN ('Y', 'YES', 'TRUE', '1')) AS product_salary_txn_count,
       count(*) FILTER (upper(is_recurring_txn) IN ('Y', 'YES', 'TRUE', '1')) AS product_recurring_txn_count,
       count(*) FILTER (upper(txn_channel) = 'MOBILE_APP') AS product_mobile_app_txn_count,
       count(DISTINCT txn_channel) AS product_unique_channels,
       count(DISTINCT txn_category_derived) AS product_unique_txn_categories
FROM product_payments
GROUP BY ALL
