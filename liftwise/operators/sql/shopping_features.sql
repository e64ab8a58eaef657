WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
vrows AS (
  SELECT c.user_id, c.created_at_pt, v.platform, v.visit_start_date_time_pt,
    v.visit_start_date_time_pt >= c.created_at_pt - INTERVAL 28 DAY AS recent,
    date_diff('hour', date_trunc('hour', v.visit_start_date_time_pt), date_trunc('hour', v.visit_end_date_time_pt)) AS visit_duration
  FROM cohort c JOIN visits v ON v.user_id = c.user_id
    AND v.visit_end_date_time_pt >= c.created_at_pt - INTERVAL 90 DAY
    AND v.visit_end_date_time_pt < c.created_at_pt),
vis AS (
  SELECT user_id, created_at_pt,
    sum(visit_duration) AS tot_visit_time, count(*) AS cnt_visits,
    count(DISTINCT platform) AS n_platforms_visited,
    max(CASE WHEN platform IN ('android', 'ios') THEN 1 ELSE 0 END) AS ever_mobile,
    sum(CASE WHEN recent THEN visit_duration END) AS tot_visit_time_l28,
    count(CASE WHEN recent THEN 1 END) AS cnt_visits_l28,
    count(DISTINCT CASE WHEN recent THEN platform END) AS n_platforms_visited_l28,
    max(CASE WHEN recent AND platform IN ('android', 'ios') THEN 1 ELSE 0 END) AS ever_mobile_l28
  FROM vrows GROUP BY user_id, created_at_pt),
hist AS (
  SELECT c.user_id, c.created_at_pt, d.delivery_id, d.delivery_created_date_time_pt, d.delivery_type,
    d.order_delivery_gmv_amt_usd AS gmv_amt, d.tip_amt_usd AS tip_amt, d.initial_tip_amt_usd AS init_tip,
    d.delivery_created_date_time_pt >= c.created_at_pt - INTERVAL 28 DAY AS l28,
    CAST(date_diff('day', CAST(lag(d.delivery_created_date_time_pt) OVER (PARTITION BY c.user_id, c.created_at_pt
         ORDER BY d.delivery_created_date_time_pt, d.delivery_id) AS DATE), CAST(d.delivery_created_date_time_pt AS DATE)) AS INTEGER) AS gap
  FROM cohort c JOIN deliveries d ON d.user_id = c.user_id AND d.delivery_created_date_time_pt < c.created_at_pt
  WHERE d.delivery_state = 'delivered' AND d.delivery_created_date_time_pt >= TIMESTAMP '2019-01-01 00:00:00'),
del AS (SELECT user_id, created_at_pt,
  CAST(min(date_diff('day', CAST(delivery_created_date_time_pt AS DATE), CAST(created_at_pt AS DATE))) AS INTEGER) AS days_since_last_completed_order,
  count(*) AS n_deliveries,
  min(gap) AS min_days_between_reorder,
  CAST(sum(gmv_amt) AS DECIMAL(22,2)) AS gmv,
  CAST(sum(tip_amt) AS DECIMAL(22,2)) AS tip,
  coalesce(CAST(sum(tip_amt) AS DOUBLE) / nullif(CAST(sum(init_tip) AS DOUBLE), 0), 0) AS avg_change_tip_pct,
  count(CASE WHEN tip_amt = 0 THEN 1 END) AS n_tips
FROM hist  GROUP BY user_id, created_at_pt),
del28 AS (SELECT user_id, created_at_pt,
  CAST(min(date_diff('day', CAST(delivery_created_date_time_pt AS DATE), CAST(created_at_pt AS DATE))) AS INTEGER) AS days_since_last_completed_order_l28,
  count(*) AS n_deliveries_l28,
  min(gap) AS min_days_between_reorder_l28,
  CAST(sum(gmv_amt) AS DECIMAL(22,2)) AS gmv_l28,
  CAST(sum(tip_amt) AS DECIMAL(22,2)) AS tip_l28,
  coalesce(CAST(sum(tip_amt) AS DOUBLE) / nullif(CAST(sum(init_tip) AS DOUBLE), 0), 0) AS avg_change_tip_pct_l28,
  count(CASE WHEN tip_amt = 0 THEN 1 END) AS n_tips_l28,
  sum(CASE WHEN delivery_type IN ('priorty_eta', 'hyperfast', 'one_hour') THEN 1 END) AS n_fast_delivery_l28,
  sum(CASE WHEN delivery_type = 'pickup' THEN 1 END) AS n_pickup_l28
FROM hist WHERE l28 GROUP BY user_id, created_at_pt)
SELECT c.user_id, c.created_at_pt,
  v.tot_visit_time, v.cnt_visits, v.n_platforms_visited, v.ever_mobile,
  v.tot_visit_time_l28, v.cnt_visits_l28, v.n_platforms_visited_l28, v.ever_mobile_l28,
  d.days_since_last_completed_order, d.n_deliveries, d.min_days_between_reorder, d.gmv, d.tip,
  d.avg_change_tip_pct, d.n_tips,
  r.days_since_last_completed_order_l28, r.n_deliveries_l28, r.min_days_between_reorder_l28, r.gmv_l28,
  r.tip_l28, r.avg_change_tip_pct_l28, r.n_tips_l28, r.n_fast_delivery_l28, r.n_pickup_l28
FROM cohort c
LEFT JOIN vis v ON v.user_id = c.user_id AND v.created_at_pt = c.created_at_pt
LEFT JOIN del d ON d.user_id = c.user_id AND d.created_at_pt = c.created_at_pt
LEFT JOIN del28 r ON r.user_id = c.user_id AND r.created_at_pt = c.created_at_pt
