SELECT row_no, nullif(dataset, '') AS dataset, customer_id, nullif(month_period, '') AS month_period,
       if(isnan(age), NULL, age) AS age,
       if(isnan(risk_profile_score), NULL, risk_profile_score) AS risk_profile_score,
       if(isnan(monthly_income_proxy), NULL, monthly_income_proxy) AS monthly_income_proxy,
       if(isnan(days_since_last_login), NULL, days_since_last_login) AS days_since_last_login,
       if(isnan(campaign_exposure_count_90d), NULL, campaign_exposure_count_90d) AS campaign_exposure_count_90d,
       if(isnan(products_ignored_count_90d), NULL, products_ignored_count_90d) AS products_ignored_count_90d,
       if(isnan(total_active_products), NULL, total_active_products) AS total_active_products,
       mobile_no,
       nullif(gender, '') AS gender,
       nullif(constitution_flag, '') AS constitution_flag,
       nullif(occupation, '') AS occupation,
       nullif(occ_desc, '') AS occ_desc,
       nullif(city, '') AS city,
       nullif(tier_map, '') AS tier_map,
       nullif(persona, '') AS persona,
       nullif(lifestage, '') AS lifestage,
       nullif(macro_cluster_persona, '') AS macro_cluster_persona,
       nullif(pref_lang, '') AS pref_lang,
       nullif(state_name, '') AS state_name,
       nullif(address_type, '') AS address_type,
       nullif(cust_health, '') AS cust_health,
       nullif(marital_status, '') AS marital_status,
       nullif(income_band, '') AS income_band,
       nullif(preferred_channel, '') AS preferred_channel,
       nullif(last_product_shown, '') AS last_product_shown,
       nullif(adviser_notes, '') AS adviser_notes
FROM customer_demographics
