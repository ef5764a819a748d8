-- uses: scored_holdings, segment_members, segment_product_rates, monthly_signals, profile_fit
WITH held AS (
    SELECT customer_id, month_period, product_code AS context FROM scored_holdings WHERE has_product = 1
), conditional AS (
    SELECT month_period, context, product_code, if(context = product_code, 0, avg(has_product)) AS probability
    FROM held JOIN scored_holdings USING (customer_id, month_period)
    GROUP BY month_period, context, product_code
), given_held AS (
    SELECT customer_id, month_period, product_code, avg(probability) AS mean_probability
    FROM held JOIN conditional USING (month_period, context)
    GROUP BY ALL
), raw AS (
    SELECT customer_id, month_period, product_code,
           coalesce(mean_probability, avg(has_product) OVER p) AS together,
           coalesce((holder_count - has_product) / nullif(customer_count - 1, 0), avg(has_product) OVER p) AS affinity
    FROM segment_members
    JOIN segment_product_rates USING (month_period, segment_key, product_code)
    LEFT JOIN given_held USING (customer_id, month_period, product_code)
    WINDOW p AS (PARTITION BY month_period, product_code)
), scored AS (
    SELECT customer_id, month_period, product_code, has_product,
           max(month_period) OVER (PARTITION BY customer_id) AS last_month,
           0.40 * coalesce(propensity_score, 0)
           + 0.20 * coalesce((together - min(together) OVER m)
                             / nullif(max(together) OVER m - min(together) OVER m, 0), 0)
           + 0.15 * coalesce((affinity - min(affinity) OVER m)
                             / nullif(max(affinity) OVER m - min(affinity) OVER m, 0), 0)
           + 0.10 * digital_intent_score + 0.10 * transaction_interest_score + 0.05 * hybrid_fit AS hybrid_score
    FROM raw
    JOIN scored_holdings USING (customer_id, month_period, product_code)
    JOIN monthly_signals USING (customer_id, month_period, product_code)
    JOIN profile_fit USING (customer_id, month_period, product_code)
    WINDOW m AS (PARTITION BY month_period)
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(hybrid_score, 9) DESC, product_code)::INT
           AS recommendation_rank,
       month_period, product_code, hybrid_score
FROM scored
WHERE month_period = last_month AND has_product = 0
QUALIFY recommendation_rank <= 3
