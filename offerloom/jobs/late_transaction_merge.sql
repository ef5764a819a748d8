-- uses: product_payments, txn_product_features
WITH touched AS (
    SELECT customer_id, month_period, product_code,
           if(bool_and(is_late), 'inserted', 'updated') AS change_kind,
           if(bool_and(is_late), NULL, count(txn_id) FILTER (NOT is_late)) AS previous_txn_count
    FROM (SELECT *, strftime(loaded_at, '%Y-%m') > month_period AS is_late FROM product_payments)
    GROUP BY customer_id, month_period, product_code
    HAVING bool_or(is_late)
)
SELECT * FROM touched JOIN txn_product_features USING (customer_id, month_period, product_code)
