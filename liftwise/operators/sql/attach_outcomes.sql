WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
snapshots AS (SELECT DISTINCT * FROM growth_daily WHERE full_date_pt = DATE '2025-07-27'),
outcomes AS (
    SELECT user_id, is_mao,
           CASE WHEN json_valid(gtv_l28) THEN try_cast(json_extract_string(gtv_l28, '$.overall') AS DOUBLE) END AS spend
    FROM snapshots
)
SELECT c.user_id, c.variant, c.created_at_pt, c.wk_ref, o.is_mao AS reporting_is_mao,
       CASE WHEN isfinite(o.spend) THEN o.spend ELSE 0 END AS reporting_gtv_l28
FROM cohort c LEFT JOIN outcomes o USING (user_id)
