-- uses: txn_product_features
SELECT * FROM txn_product_features
