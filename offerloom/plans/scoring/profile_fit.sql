-- uses: customer_product_spine
WITH points AS (
    SELECT customer_id, month_period, product_code,
           monthly_income_proxy AS income, avg_monthly_balance_proxy AS balance, total_txn_count AS txns,
           30 + CASE product_code
               WHEN 'PL' THEN if(age BETWEEN 24 AND 55, 20, 0) + if(income >= 50000, 15, 0) + if(txns >= 10, 10, 0)
                   + if(upper(salary_credit_flag) = 'Y' OR contains(lower(occupation), 'sal'), 20, 0)
               WHEN 'CC' THEN if(age BETWEEN 21 AND 60, 20, 0) + if(income >= 40000, 20, 0) + if(txns >= 15, 15, 0)
                   + if(contains(lower(tier_map), 'metro'), 10, 0)
               WHEN 'HL' THEN if(age BETWEEN 28 AND 60, 20, 0) + if(income >= 100000, 25, 0)
                   + if(contains(lower(lifestage), 'married'), 15, 0) + if(balance >= 200000, 10, 0)
               WHEN 'SA' THEN 30 + if(txns >= 3, 10, 0) + if(balance >= 10000, 10, 0)
               WHEN 'RD' THEN if(age >= 30, 20, 0) + if(balance >= 50000, 15, 0) + if(income >= 30000, 10, 0)
                   + if(regexp_matches(lower(persona), 'conservative|planner'), 15, 0)
               WHEN 'MF' THEN if(income >= 75000, 20, 0) + if(risk_profile_score >= 650, 20, 0)
                   + if(regexp_matches(lower(persona), 'invest|affluent'), 15, 0) + if(age BETWEEN 25 AND 60, 10, 0)
           END AS hybrid_points,
           if((product_code = 'PL' AND txns >= 10) OR (product_code = 'SA' AND txns >= 3), 5, 0) AS baseline_extra
    FROM customer_product_spine
)
SELECT customer_id, month_period, product_code,
       least(hybrid_points + baseline_extra, 100) / 100 AS baseline_fit,
       least(hybrid_points, 100) / 100 AS hybrid_fit
FROM points
