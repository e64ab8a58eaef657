SELECT g.* FROM growth_daily g,
  (SELECT min(wk_ref) - INTERVAL 1 DAY AS lo, max(wk_ref) + INTERVAL 6 DAY AS hi FROM exposures) b
WHERE g.full_date_pt >= b.lo AND g.full_date_pt <= b.hi
