WITH rows AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
units AS (
  SELECT user_id, created_at_pt, count(*) AS n_rows, any_value(variant) AS variant, any_value(wk_ref) AS wk_ref
  FROM rows GROUP BY user_id, created_at_pt),
valid AS (
  SELECT user_id, variant, created_at_pt, wk_ref FROM units
  WHERE n_rows = 1 AND variant IN (0, 1) AND wk_ref IS NOT NULL)
SELECT v.*, count(*) OVER (PARTITION BY user_id) AS n_exposures_of_user FROM valid v
