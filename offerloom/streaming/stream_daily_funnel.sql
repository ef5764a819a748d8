WITH visits AS (
    SELECT * REPLACE (regexp_replace(product_code, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS product_code)
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM digital_clicks)
)
SELECT click_ts::DATE AS click_date, product_code, count(*) AS visits,
       count(*) FILTER (upper(cta_clicked_flag) IN ('Y', 'YES', 'TRUE', '1')) AS cta_clicks,
       count(*) FILTER (upper(application_started_flag) IN ('Y', 'YES', 'TRUE', '1')) AS applications,
       count(*) FILTER (upper(booking_completed_flag) IN ('Y', 'YES', 'TRUE', '1')) AS bookings,
       coalesce(sum(time_on_page_seconds) FILTER (isfinite(time_on_page_seconds)), 0) AS total_seconds
FROM visits
WHERE click_ts IS NOT NULL AND product_code IN ('PL', 'CC', 'HL', 'SA', 'RD', 'MF')
GROUP BY ALL
