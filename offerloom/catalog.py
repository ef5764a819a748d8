"""The product catalog, shared column names and join keys."""

# The scored products, in catalog order.
PRODUCT_NAMES = {
    "PL": "Personal Loan",
    "CC": "Credit Card",
    "HL": "Home Loan",
    "SA": "Savings Account",
    "RD": "Recurring Deposit",
    "MF": "Mutual Fund",
}
PRODUCTS = tuple(PRODUCT_NAMES)

PROPENSITY_COLUMNS = {code: f"{code.lower()}_p" for code in PRODUCTS}
COUNT_COLUMNS = {code: f"{code.lower()}_count" for code in PRODUCTS}
FLAG_COLUMNS = {code: f"has_{code.lower()}" for code in PRODUCTS}
RATE_COLUMNS = {code: f"{code.lower()}_holding_rate" for code in PRODUCTS}

CUSTOMER_MONTH_KEY = ["customer_id", "month_period"]
CUSTOMER_PRODUCT_KEY = ["customer_id", "product_code"]
CUSTOMER_MONTH_PRODUCT_KEY = ["customer_id", "month_period", "product_code"]
