-- uses: customer_snapshot
SELECT * FROM customer_snapshot
