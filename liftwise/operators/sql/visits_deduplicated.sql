WITH one AS (SELECT DISTINCT ON (visit_id) visit_id, user_id, platform, visit_start_date_time_pt,
                    visit_end_date_time_pt, recorded_at FROM visits)
SELECT * FROM one
WHERE visit_end_date_time_pt IS NULL OR visit_end_date_time_pt >= visit_start_date_time_pt
