WITH visits AS (
    SELECT * REPLACE (regexp_replace(product_code, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS product_code)
    FROM digital_clicks
    WHERE customer_id IS NOT NULL AND regexp_full_match(month_period, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT customer_id, month_period, product_code,
       count(click_id) AS click_count,
       avg(coalesce(funnel_depth, 0)) AS avg_funnel_depth,
       max(coalesce(funnel_depth, 0)) AS max_funnel_depth,
       coalesce(sum(time_on_page_seconds) FILTER (isfinite(time_on_page_seconds)), 0) AS total_time_on_page_seconds,
       count(*) FILTER (upper(cta_clicked_flag) IN ('Y', 'YES', 'TRUE', '1')) AS cta_click_count,
       count(*) FILTER (upper(application_started_flag) IN ('Y', 'YES', 'TRUE', '1')) AS application_started_count,
       count(*) FILTER (upper(booking_completed_flag) IN ('Y', 'YES', 'TRUE', '1')) AS booking_completed_count,
       count(*) FILTER (upper(product_shown_before_flag) IN ('Y', 'YES', 'TRUE', '1')) AS product_shown_before_count
FROM visits
WHERE product_code IN ('PL', 'CC', 'HL', 'SA', 'RD', 'MF')
GROUP BY ALL
