WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
hist AS (
  SELECT c.user_id, c.created_at_pt, d.delivery_id, d.delivery_created_date_time_pt
  FROM cohort c JOIN deliveries d ON d.user_id = c.user_id AND d.delivery_created_date_time_pt < c.created_at_pt
  WHERE d.delivery_state = 'delivered' AND d.delivery_created_date_time_pt >= TIMESTAMP '2019-01-01 00:00:00')
SELECT user_id, created_at_pt, delivery_id, delivery_created_date_time_pt,
  CAST(date_diff('day', CAST(lag(delivery_created_date_time_pt) OVER w AS DATE), CAST(delivery_created_date_time_pt AS DATE)) AS INTEGER) AS days_between_reorder
FROM hist
WINDOW w AS (PARTITION BY user_id, created_at_pt ORDER BY delivery_created_date_time_pt, delivery_id)
