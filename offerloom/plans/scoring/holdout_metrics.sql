-- uses: holdout_ranks
SELECT model_name,
       unnest(['hit_rate_at_1', 'hit_rate_at_2', 'hit_rate_at_3', 'hit_rate_at_5', 'mrr', 'mean_target_rank'])
           AS metric,
       unnest([avg((target_rank <= 1)::INT), avg((target_rank <= 2)::INT), avg((target_rank <= 3)::INT),
               avg((target_rank <= 5)::INT), avg(1 / target_rank), avg(target_rank)]) AS metric_value,
       count(*) AS evaluated_customer_months
FROM holdout_ranks
GROUP BY model_name
