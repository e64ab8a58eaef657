WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
rows AS (
  SELECT c.user_id, c.created_at_pt, v.platform, v.visit_start_date_time_pt,
    date_diff('hour', date_trunc('hour', v.visit_start_date_time_pt), date_trunc('hour', v.visit_end_date_time_pt)) AS visit_duration
  FROM cohort c JOIN visits v ON v.user_id = c.user_id
    AND v.visit_end_date_time_pt >= c.created_at_pt - INTERVAL 90 DAY
    AND v.visit_end_date_time_pt < c.created_at_pt)
SELECT user_id, created_at_pt,
  CAST(min(date_diff('day', CAST(visit_start_date_time_pt AS DATE), CAST(created_at_pt AS DATE))) AS INTEGER) AS days_since_last_visit,
  sum(visit_duration) AS tot_visit_time,
  count(*) AS cnt_visits,
  count(DISTINCT platform) AS n_platforms_visited,
  max(CASE WHEN platform IN ('android', 'ios') THEN 1 ELSE 0 END) AS ever_mobile
FROM rows GROUP BY user_id, created_at_pt
