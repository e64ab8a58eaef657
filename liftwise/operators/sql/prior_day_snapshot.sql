WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures)
SELECT c.user_id, c.variant, c.created_at_pt, c.wk_ref, g.full_date_pt AS measured_date,
       g.is_wao, g.is_mao, g.is_hao, g.signup_date_pt, g.activation_date_pt
FROM cohort c JOIN (SELECT DISTINCT * FROM growth_daily) g
  ON g.user_id = c.user_id AND g.full_date_pt = CAST(c.created_at_pt AS DATE) - INTERVAL 1 DAY
