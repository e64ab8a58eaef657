SELECT min(wk_ref) AS wk_begin, max(wk_ref) AS wk_end,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, created_at_pt FROM exposures)) AS n_units
FROM exposures
