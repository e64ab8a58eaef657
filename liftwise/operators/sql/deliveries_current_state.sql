WITH base AS (
  SELECT * FROM (SELECT DISTINCT * FROM deliveries)
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY tip_amt_usd DESC NULLS LAST) = 1),
ch AS (SELECT DISTINCT delivery_id, op, delivery_state, tip_amt_usd, updated_at FROM delivery_updates),
deleted AS (SELECT DISTINCT delivery_id FROM ch WHERE op = 'delete'),
st AS (
  SELECT delivery_id, delivery_state FROM ch WHERE op = 'update' AND delivery_state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY delivery_id
    ORDER BY updated_at DESC, delivery_state DESC, tip_amt_usd DESC NULLS LAST) = 1),
tp AS (
  SELECT delivery_id, tip_amt_usd FROM ch WHERE op = 'update' AND tip_amt_usd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY delivery_id
    ORDER BY updated_at DESC, delivery_state DESC NULLS LAST, tip_amt_usd DESC) = 1)
SELECT b.delivery_id, b.order_id, b.user_id, b.delivery_created_date_time_pt, b.delivery_type,
  coalesce(st.delivery_state, b.delivery_state) AS delivery_state,
  b.order_delivery_gmv_amt_usd,
  coalesce(tp.tip_amt_usd, b.tip_amt_usd) AS tip_amt_usd,
  b.initial_tip_amt_usd
FROM base b
LEFT JOIN st ON st.delivery_id = b.delivery_id
LEFT JOIN tp ON tp.delivery_id = b.delivery_id
WHERE b.delivery_id NOT IN (SELECT delivery_id FROM deleted)
