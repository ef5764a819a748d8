SELECT * FROM (VALUES
    (1, 'PL', 'Personal Loan'), (2, 'CC', 'Credit Card'), (3, 'HL', 'Home Loan'),
    (4, 'SA', 'Savings Account'), (5, 'RD', 'Recurring Deposit'), (6, 'MF', 'Mutual Fund')
) products (catalog_place, product_code, standard_name)
