WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures),
snap AS (
  SELECT c.user_id, c.variant, c.created_at_pt, c.wk_ref, g.full_date_pt AS measured_date, g.*
  FROM cohort c JOIN (SELECT DISTINCT * FROM growth_daily) g
    ON g.user_id = c.user_id AND g.full_date_pt = CAST(c.created_at_pt AS DATE) - INTERVAL 1 DAY),
act AS (
  SELECT user_id, days_signup_to_activation,
    max(coalesce(activation_warehouse_name, 'X')) AS activation_warehouse_name,
    max(coalesce(email_domain, 'X')) AS email_domain,
    max(coalesce(attrb_activation_channel, 'X')) AS attrb_activation_channel,
    max(coalesce(activation_platform, 'X')) AS activation_platform,
    max(coalesce(activation_region_id, -1)) AS activation_region_name
  FROM activations GROUP BY user_id, days_signup_to_activation)
SELECT g.user_id, g.variant, g.created_at_pt, g.wk_ref, CAST(g.measured_date AS DATE) AS measured_date,
  g.is_wao, g.is_mao, g.is_hao,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.gtv_l1) THEN json_extract_string(g.gtv_l1, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l1) THEN json_extract_string(g.gtv_l1, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l1) THEN json_extract_string(g.gtv_l1, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS gtv_l1,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.gtv_l7) THEN json_extract_string(g.gtv_l7, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l7) THEN json_extract_string(g.gtv_l7, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l7) THEN json_extract_string(g.gtv_l7, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS gtv_l7,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.gtv_l28) THEN json_extract_string(g.gtv_l28, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l28) THEN json_extract_string(g.gtv_l28, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l28) THEN json_extract_string(g.gtv_l28, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS gtv_l28,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.gtv_l91) THEN json_extract_string(g.gtv_l91, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l91) THEN json_extract_string(g.gtv_l91, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.gtv_l91) THEN json_extract_string(g.gtv_l91, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS gtv_l91,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.gtv_lifetime) THEN json_extract_string(g.gtv_lifetime, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.gtv_lifetime) THEN json_extract_string(g.gtv_lifetime, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.gtv_lifetime) THEN json_extract_string(g.gtv_lifetime, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS gtv_lifetime,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.deliveries_l1) THEN json_extract_string(g.deliveries_l1, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_l1) THEN json_extract_string(g.deliveries_l1, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_l1) THEN json_extract_string(g.deliveries_l1, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS deliveries_l1,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.deliveries_l7) THEN json_extract_string(g.deliveries_l7, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_l7) THEN json_extract_string(g.deliveries_l7, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_l7) THEN json_extract_string(g.deliveries_l7, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS deliveries_l7,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.deliveries_l28) THEN json_extract_string(g.deliveries_l28, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_l28) THEN json_extract_string(g.deliveries_l28, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_l28) THEN json_extract_string(g.deliveries_l28, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS deliveries_l28,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.deliveries_lifetime) THEN json_extract_string(g.deliveries_lifetime, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_lifetime) THEN json_extract_string(g.deliveries_lifetime, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.deliveries_lifetime) THEN json_extract_string(g.deliveries_lifetime, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS deliveries_lifetime,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.visits_l1) THEN json_extract_string(g.visits_l1, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.visits_l1) THEN json_extract_string(g.visits_l1, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.visits_l1) THEN json_extract_string(g.visits_l1, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS visits_l1,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.visits_l7) THEN json_extract_string(g.visits_l7, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.visits_l7) THEN json_extract_string(g.visits_l7, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.visits_l7) THEN json_extract_string(g.visits_l7, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS visits_l7,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.visits_l28) THEN json_extract_string(g.visits_l28, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.visits_l28) THEN json_extract_string(g.visits_l28, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.visits_l28) THEN json_extract_string(g.visits_l28, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS visits_l28,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.visits_l91) THEN json_extract_string(g.visits_l91, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.visits_l91) THEN json_extract_string(g.visits_l91, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.visits_l91) THEN json_extract_string(g.visits_l91, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS visits_l91,
  CASE WHEN abs(TRY_CAST(CASE WHEN json_valid(g.visits_lifetime) THEN json_extract_string(g.visits_lifetime, '$.overall') END AS DOUBLE)) < 1e8 AND abs(round(TRY_CAST(CASE WHEN json_valid(g.visits_lifetime) THEN json_extract_string(g.visits_lifetime, '$.overall') END AS DECIMAL(38,18)), 2)) < 1e8 THEN CAST(round(TRY_CAST(CASE WHEN json_valid(g.visits_lifetime) THEN json_extract_string(g.visits_lifetime, '$.overall') END AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS visits_lifetime,
  CAST(coalesce(date_diff('day', g.signup_date_pt, g.measured_date), -1) AS INTEGER) AS signup_days,
  CAST(coalesce(date_diff('day', g.activation_date_pt, g.measured_date), -1) AS INTEGER) AS activation_days,
  a.days_signup_to_activation,
  coalesce(a.activation_warehouse_name, 'X') AS activation_warehouse_name,
  coalesce(a.email_domain, 'X') AS email_domain,
  coalesce(a.attrb_activation_channel, 'X') AS attrb_activation_channel,
  coalesce(a.activation_platform, 'X') AS activation_platform,
  coalesce(a.activation_region_name, -1) AS activation_region_name
FROM snap g LEFT JOIN act a ON a.user_id = g.user_id
