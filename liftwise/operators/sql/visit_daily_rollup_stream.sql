WITH one AS (SELECT DISTINCT ON (visit_id) * FROM visits),
ok AS (
  SELECT * FROM one
  WHERE visit_end_date_time_pt IS NULL OR visit_end_date_time_pt >= visit_start_date_time_pt)
SELECT user_id, CAST(visit_start_date_time_pt AS DATE) AS visit_date, count(*) AS n_visits,
  coalesce(sum(date_diff('hour', date_trunc('hour', visit_start_date_time_pt),
                         date_trunc('hour', visit_end_date_time_pt))), 0) AS visit_hours,
  count(*) FILTER (WHERE visit_end_date_time_pt IS NULL) AS n_open,
  count(DISTINCT platform) AS n_platforms
FROM ok GROUP BY user_id, CAST(visit_start_date_time_pt AS DATE)
