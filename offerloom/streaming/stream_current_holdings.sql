-- uses: dated_holdings
SELECT customer_id, month_period, row_no, has_pl, has_cc, has_hl, has_sa, has_rd, has_mf
FROM dated_holdings
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month_period DESC, row_no) = 1
