-- uses: hybrid_scores, holdout_targets
WITH candidates AS (
    SELECT customer_id, month_period, product_code, target_product,
           unnest(['propensity_only', 'baseline_digital_txn', 'segment_affinity', 'cooccurrence', 'hybrid'])
               AS model_name,
           unnest([propensity_score, digital_txn_score, segment_affinity_score_norm, cooccurrence_score_norm,
                   hybrid_raw_score]) AS score
    FROM hybrid_scores JOIN holdout_targets USING (customer_id, month_period)
    WHERE has_product = 0 OR product_code = target_product
)
SELECT customer_id, month_period, model_name, target_product, score AS target_score,
       row_number() OVER (PARTITION BY customer_id, month_period, model_name
                          ORDER BY round(score, 9) DESC, product_code)::INT AS target_rank
FROM candidates
QUALIFY product_code = target_product
