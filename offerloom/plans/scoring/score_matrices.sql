-- uses: hybrid_scores
WITH cells AS (
    SELECT unnest(['hybrid', 'propensity', 'cooccurrence', 'segment_affinity', 'holdings']) AS matrix_name,
           customer_id, month_period, product_code,
           unnest([hybrid_score, propensity_score, cooccurrence_score_norm, segment_affinity_score_norm, has_product])
               AS cell
    FROM hybrid_scores
)
SELECT matrix_name, customer_id, month_period,
       max(cell) FILTER (product_code = 'PL') AS pl, max(cell) FILTER (product_code = 'CC') AS cc,
       max(cell) FILTER (product_code = 'HL') AS hl, max(cell) FILTER (product_code = 'SA') AS sa,
       max(cell) FILTER (product_code = 'RD') AS rd, max(cell) FILTER (product_code = 'MF') AS mf
FROM cells
GROUP BY ALL
