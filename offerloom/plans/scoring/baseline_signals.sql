-- uses: customer_product_spine
SELECT customer_id, month_period, product_code,
       0.30 * coalesce((click_count - min(click_count) OVER w)
           / nullif(max(click_count) OVER w - min(click_count) OVER w, 0), 0)
       + 0.25 * coalesce((max_funnel_depth - min(max_funnel_depth) OVER w)
           / nullif(max(max_funnel_depth) OVER w - min(max_funnel_depth) OVER w, 0), 0)
       + 0.20 * coalesce((total_time_on_page_seconds - min(total_time_on_page_seconds) OVER w)
           / nullif(max(total_time_on_page_seconds) OVER w - min(total_time_on_page_seconds) OVER w, 0), 0)
       + 0.15 * coalesce((cta_click_count - min(cta_click_count) OVER w)
           / nullif(max(cta_click_count) OVER w - min(cta_click_count) OVER w, 0), 0)
       + 0.10 * coalesce((application_started_count - min(application_started_count) OVER w)
           / nullif(max(application_started_count) OVER w - min(application_started_count) OVER w, 0), 0)
           AS digital_intent_score,
       0.45 * coalesce((product_txn_count - min(product_txn_count) OVER w)
           / nullif(max(product_txn_count) OVER w - min(product_txn_count) OVER w, 0), 0)
       + 0.35 * coalesce((product_txn_amount_sum - min(product_txn_amount_sum) OVER w)
           / nullif(max(product_txn_amount_sum) OVER w - min(product_txn_amount_sum) OVER w, 0), 0)
       + 0.20 * coalesce((product_unique_txn_categories - min(product_unique_txn_categories) OVER w)
           / nullif(max(product_unique_txn_categories) OVER w - min(product_unique_txn_categories) OVER w, 0), 0)
           AS transaction_interest_score,
       0.50 * coalesce((login_count_30d - min(login_count_30d) OVER w)
           / nullif(max(login_count_30d) OVER w - min(login_count_30d) OVER w, 0), 0)
       + 0.30 * coalesce((total_txn_count - min(total_txn_count) OVER w)
           / nullif(max(total_txn_count) OVER w - min(total_txn_count) OVER w, 0), 0)
       + 0.20 * coalesce((campaign_exposure_count_90d - min(campaign_exposure_count_90d) OVER w)
           / nullif(max(campaign_exposure_count_90d) OVER w - min(campaign_exposure_count_90d) OVER w, 0), 0)
           AS customer_activity_score
FROM customer_product_spine
WINDOW w AS ()
