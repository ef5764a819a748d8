-- uses: customer_snapshot
SELECT customer_id, column_name, written, coalesce(written, 'Missing') AS level
FROM customer_snapshot UNPIVOT INCLUDE NULLS (written FOR column_name IN (
    gender, constitution_flag, occupation, occ_desc, city, tier_map, persona, lifestage, macro_cluster_persona,
    pref_lang, state_name, address_type, cust_health, marital_status, income_band, preferred_channel,
    last_product_shown))
