-- uses: customer_product_spine
SELECT customer_id, month_period, product_code, has_product,
       concat_ws('|', coalesce(persona_code, 'UNKNOWN'), coalesce(income_band_code, 'UNKNOWN'),
                 coalesce(lifestage_code, 'UNKNOWN')) AS segment_key
FROM customer_product_spine
