WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
hist AS (
  SELECT c.user_id, c.created_at_pt, d.delivery_id, d.delivery_created_date_time_pt, d.delivery_type,
    d.order_delivery_gmv_amt_usd AS gmv_amt, d.tip_amt_usd AS tip_amt, d.initial_tip_amt_usd AS init_tip,
    d.delivery_created_date_time_pt >= c.created_at_pt - INTERVAL 28 DAY AS l28,
    CAST(date_diff('day', CAST(lag(d.delivery_created_date_time_pt) OVER (PARTITION BY c.user_id, c.created_at_pt
         ORDER BY d.delivery_created_date_time_pt, d.delivery_id) AS DATE), CAST(d.delivery_created_date_time_pt AS DATE)) AS INTEGER) AS gap
  FROM cohort c JOIN deliveries d ON d.user_id = c.user_id AND d.delivery_created_date_time_pt < c.created_at_pt
  WHERE d.delivery_state = 'delivered' AND d.delivery_created_date_time_pt >= TIMESTAMP '2019-01-01 00:00:00')
SELECT user_id, created_at_pt,
  CAST(min(date_diff('day', CAST(delivery_created_date_time_pt AS DATE), CAST(created_at_pt AS DATE))) AS INTEGER) AS days_since_last_completed_order,
  count(*) AS n_deliveries,
  min(gap) AS min_days_between_reorder,
  CAST(sum(gmv_amt) AS DECIMAL(22,2)) AS gmv,
  CAST(sum(tip_amt) AS DECIMAL(22,2)) AS tip,
  coalesce(CAST(sum(tip_amt) AS DOUBLE) / nullif(CAST(sum(init_tip) AS DOUBLE), 0), 0) AS avg_change_tip_pct,
  count(CASE WHEN tip_amt = 0 THEN 1 END) AS n_tips
FROM hist  GROUP BY user_id, created_at_pt
