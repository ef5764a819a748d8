-- uses: conversion_labels, hybrid_scores
WITH score_names AS (
    SELECT ['propensity_score', 'digital_intent_score', 'transaction_interest_score', 'profile_fit_score',
            'segment_affinity_score_norm', 'cooccurrence_score_norm', 'hybrid_score'] AS listed
), scores AS (
    SELECT converted, unnest((FROM score_names)) AS score_name,
           unnest([propensity_score, digital_intent_score, transaction_interest_score, profile_fit_score,
                   segment_affinity_score_norm, cooccurrence_score_norm, hybrid_score]) AS score
    FROM conversion_labels JOIN hybrid_scores USING (customer_id, product_code, has_product)
    WHERE month_period = '2026-06' AND has_product = 0
), placed AS (
    SELECT *, avg(converted) OVER (PARTITION BY score_name ORDER BY round(score, 9) DESC) AS precision_here,
           sum(1 - converted) OVER (PARTITION BY score_name ORDER BY round(score, 9))
               - sum(1 - converted) OVER (PARTITION BY score_name, round(score, 9)) / 2 AS negatives_beaten
    FROM scores
)
SELECT score_name, count(converted) AS row_count, count(*) FILTER (converted = 1) AS positives,
       avg(negatives_beaten) FILTER (converted = 1) / nullif(row_count - positives, 0) AS roc_auc,
       avg(precision_here) FILTER (converted = 1) AS average_precision,
       avg(score) FILTER (converted = 1) AS mean_score_converted,
       avg(score) FILTER (converted = 0) AS mean_score_other
FROM (SELECT unnest(listed) AS score_name FROM score_names) LEFT JOIN placed USING (score_name)
GROUP BY score_name
