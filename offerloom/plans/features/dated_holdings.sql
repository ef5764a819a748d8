SELECT *, printf('%d-%02d', snap_year, snap_month) AS month_period,
       coalesce(isfinite(pl_count) AND pl_count > 0, false)::INT AS has_pl,
       coalesce(isfinite(cc_count) AND cc_count > 0, false)::INT AS has_cc,
       coalesce(isfinite(hl_count) AND hl_count > 0, false)::INT AS has_hl,
       coalesce(isfinite(sa_count) AND sa_count > 0, false)::INT AS has_sa,
       coalesce(isfinite(rd_count) AND rd_count > 0, false)::INT AS has_rd,
       coalesce(isfinite(mf_count) AND mf_count > 0, false)::INT AS has_mf
FROM product_holdings
WHERE customer_id IS NOT NULL AND snap_year BETWEEN 1000 AND 9999 AND snap_month BETWEEN 1 AND 12
