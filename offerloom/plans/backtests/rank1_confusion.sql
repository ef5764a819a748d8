-- uses: clean_conversions, cluster_knn_top_n
WITH outcomes AS (
    SELECT unnest(['PL', 'CC', 'HL', 'SA', 'RD', 'MF', 'NO_RECOMMENDATION']) AS outcome
), observed AS (
    SELECT c.product_code AS taken, coalesce(o.product_code, 'NO_RECOMMENDATION') AS offered
    FROM clean_conversions c
    LEFT JOIN cluster_knn_top_n o ON o.customer_id = c.customer_id AND recommendation_rank = 1
)
SELECT a.outcome AS actual_product, p.outcome AS predicted_product,
       (SELECT count(*) FROM observed WHERE taken = a.outcome AND offered = p.outcome) AS conversions
FROM outcomes a, outcomes p
