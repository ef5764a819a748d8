-- uses: scored_holdings, scored_products
WITH held AS (
    SELECT DISTINCT customer_id, product_code FROM scored_holdings WHERE has_product = 1
), counts AS (
    SELECT candidate.product_code AS candidate_product, context.product_code AS context_product,
           (SELECT count(*) FROM held WHERE product_code = candidate.product_code) AS candidate_holders,
           (SELECT count(*) FROM held WHERE product_code = context.product_code) AS context_holders,
           (SELECT count(*) FROM held a JOIN held b USING (customer_id)
            WHERE a.product_code = candidate.product_code AND b.product_code = context.product_code) AS both_holders
    FROM scored_products candidate, scored_products context
)
SELECT candidate_product, context_product, context_holders, both_holders,
       if(candidate_product = context_product OR context_holders = 0, 0, both_holders / context_holders)
           AS conditional_probability,
       if(candidate_holders = 0, 0,
          conditional_probability * (SELECT count(DISTINCT customer_id) FROM scored_holdings) / candidate_holders)
           AS lift
FROM counts
