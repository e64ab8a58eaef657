WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
rows AS (
  SELECT c.user_id, c.created_at_pt, v.platform, v.visit_start_date_time_pt,
    v.visit_start_date_time_pt >= c.created_at_pt - INTERVAL 28 DAY AS recent,
    date_diff('hour', date_trunc('hour', v.visit_start_date_time_pt), date_trunc('hour', v.visit_end_date_time_pt)) AS visit_duration
  FROM cohort c JOIN visits v ON v.user_id = c.user_id
    AND v.visit_end_date_time_pt >= c.created_at_pt - INTERVAL 90 DAY
    AND v.visit_end_date_time_pt < c.created_at_pt)
SELECT user_id, created_at_pt,
  CAST(least(28, min(date_diff('day', CAST(visit_start_date_time_pt AS DATE), CAST(created_at_pt AS DATE)))) AS INTEGER) AS days_since_last_visit_l28,
  sum(CASE WHEN recent THEN visit_duration END) AS tot_visit_time_l28,
  count(CASE WHEN recent THEN 1 END) AS cnt_visits_l28,
  count(DISTINCT CASE WHEN recent THEN platform END) AS n_platforms_visited_l28,
  max(CASE WHEN recent AND platform IN ('android', 'ios') THEN 1 ELSE 0 END) AS ever_mobile_l28
FROM rows GROUP BY user_id, created_at_pt
