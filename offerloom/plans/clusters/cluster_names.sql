-- uses: cluster_profiles
SELECT macro_cluster,
       CASE WHEN top_income_band LIKE '%HNI%' OR top_persona LIKE '%HNI%'
                 OR round(avg_monthly_income_proxy, 9) >= 400000
                THEN if(round(mf_holding_rate, 9) >= 0.30, 'HNI / wealth-oriented', 'High-income premium')
            WHEN round(avg_age, 9) <= 30
                THEN 'Young digitally active' || if(round(cc_holding_rate, 9) >= 0.40, ' / credit-ready', '')
            WHEN round(coalesce(avg_digital_days_since_last_login, avg_days_since_last_login), 9) >= 70
                THEN 'Dormant / low digital activity'
            WHEN round(rd_holding_rate, 9) >= 0.30 THEN 'Mature savings / RD-oriented'
            WHEN round(cc_holding_rate, 9) >= 0.50 THEN 'Credit-card-heavy engaged'
            WHEN round(pl_holding_rate, 9) >= 0.22 THEN 'Personal-loan opportunity'
            WHEN regexp_matches(top_persona, 'Value|Family') OR top_lifestage LIKE '%Family%'
                THEN 'Family / value-seeker'
            ELSE 'General mixed customer' END || ' segment' AS cluster_name
FROM cluster_profiles
