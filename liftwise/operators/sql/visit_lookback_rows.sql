WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures)
SELECT c.user_id, c.created_at_pt, v.visit_id, v.platform, v.visit_start_date_time_pt, v.visit_end_date_time_pt,
  date_diff('hour', date_trunc('hour', v.visit_start_date_time_pt), date_trunc('hour', v.visit_end_date_time_pt)) AS visit_duration
FROM cohort c JOIN visits v ON v.user_id = c.user_id
  AND v.visit_end_date_time_pt >= c.created_at_pt - INTERVAL 90 DAY
  AND v.visit_end_date_time_pt < c.created_at_pt
