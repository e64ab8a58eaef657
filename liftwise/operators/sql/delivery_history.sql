WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures)
SELECT c.user_id, c.created_at_pt, d.delivery_id, d.order_id, d.delivery_created_date_time_pt, d.delivery_type,
  d.order_delivery_gmv_amt_usd, d.tip_amt_usd, d.initial_tip_amt_usd,
  d.delivery_created_date_time_pt >= c.created_at_pt - INTERVAL 28 DAY AS l28
FROM cohort c JOIN deliveries d ON d.user_id = c.user_id AND d.delivery_created_date_time_pt < c.created_at_pt
WHERE d.delivery_state = 'delivered' AND d.delivery_created_date_time_pt >= TIMESTAMP '2019-01-01 00:00:00'
