-- uses: customer_snapshot
SELECT customer_id, coalesce(macro_cluster_persona, 'Missing') AS macro_cluster,
       unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF']) AS product_code,
       unnest([1, 2, 3, 4, 5, 6]) AS catalog_place,
       unnest([has_pl, has_cc, has_hl, has_sa, has_rd, has_mf]) AS has_product
FROM customer_snapshot
