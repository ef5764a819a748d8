-- uses: hybrid_scores, hybrid_top_n, holdout_metrics
WITH counts (check_name, n) AS (
    SELECT 'model_ready_rows', count(*)::DOUBLE FROM hybrid_scores
    UNION ALL SELECT 'unique_customers', count(DISTINCT customer_id) FROM hybrid_scores
    UNION ALL SELECT 'top_n_rows', count(*) FROM hybrid_top_n
    UNION ALL SELECT 'products', count(DISTINCT product_code) FROM hybrid_scores
    UNION ALL SELECT 'held_with_positive_score', count(*) FROM hybrid_scores WHERE has_product = 1 AND hybrid_score > 0
    UNION ALL SELECT 'holdout_hit_rate_at_3', metric_value FROM holdout_metrics
              WHERE model_name = 'hybrid' AND metric = 'hit_rate_at_3'
)
SELECT check_name, n AS check_value, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
       CASE check_name WHEN 'products' THEN if(n = 6, 'PASS', 'WARN')
                       WHEN 'held_with_positive_score' THEN if(n = 0, 'PASS', 'FAIL')
                       WHEN 'holdout_hit_rate_at_3' THEN 'PASS'
                       ELSE if(n > 0, 'PASS', 'FAIL') END AS status
FROM counts
UNION ALL
SELECT signal || '_range', NULL, low, high, if(low >= -0.001 AND high <= 1.001, 'PASS', 'WARN')
FROM (
    SELECT unnest(['propensity_score', 'digital_intent_score', 'transaction_interest_score',
                   'cooccurrence_score_norm', 'segment_affinity_score_norm', 'hybrid_score']) AS signal,
           unnest([min(propensity_score), min(digital_intent_score), min(transaction_interest_score),
                   min(cooccurrence_score_norm), min(segment_affinity_score_norm), min(hybrid_score)]) AS low,
           unnest([max(propensity_score), max(digital_intent_score), max(transaction_interest_score),
                   max(cooccurrence_score_norm), max(segment_affinity_score_norm), max(hybrid_score)]) AS high
    FROM hybrid_scores
)
