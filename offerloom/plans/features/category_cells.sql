WITH cells AS (
    SELECT row_no, column_name, regexp_replace(written, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed
    FROM customer_demographics UNPIVOT INCLUDE NULLS (written FOR column_name IN (
        gender, constitution_flag, occupation, occ_desc, city, tier_map, persona, lifestage, macro_cluster_persona,
        pref_lang, state_name, address_type, cust_health, marital_status, income_band, preferred_channel,
        last_product_shown))
)
SELECT row_no, column_name, CASE WHEN trimmed NOT IN ('', 'nan') THEN trimmed ELSE 'UNKNOWN' END AS column_value
FROM cells
