WITH cohort AS (SELECT DISTINCT user_id, variant, created_at_pt, wk_ref FROM exposures)
SELECT c.user_id, c.created_at_pt,
  b.max_days_since_previous_order_fav_store_last_five_deliveries, b.avg_days_since_previous_order_fav_store_last_five_deliveries, b.days_since_last_order_fav_store_last_five_deliveries, b.avg_initial_charge_amt_usd_fav_store_last_five_deliveries, b.avg_initial_tip_amt_usd_fav_store_last_five_deliveries, b.num_pickup_fav_store_last_five_deliveries, b.num_deliveries_fav_store_last_five_deliveries, b.total_items_fav_store_last_five_deliveries, b.total_spend_fav_store_last_five_deliveries, b.pct_alcohol_items_fav_store_last_five_deliveries, b.pct_kosher_items_fav_store_last_five_deliveries, b.pct_low_fat_items_fav_store_last_five_deliveries, b.pct_organic_items_fav_store_last_five_deliveries, b.pct_sugar_free_items_fav_store_last_five_deliveries, b.pct_vegan_items_fav_store_last_five_deliveries, b.pct_has_ingredient_items_fav_store_last_five_deliveries, b.pct_fat_free_items_fav_store_last_five_deliveries, b.pct_gluten_free_items_fav_store_last_five_deliveries, b.pct_vegetarian_items_fav_store_last_five_deliveries, b.pct_spend_alcohol_fav_store_last_five_deliveries, b.pct_spend_kosher_fav_store_last_five_deliveries, b.pct_spend_low_fat_fav_store_last_five_deliveries, b.pct_spend_organic_fav_store_last_five_deliveries, b.pct_spend_sugar_free_fav_store_last_five_deliveries, b.pct_spend_vegan_fav_store_last_five_deliveries, b.pct_spend_has_ingredient_fav_store_last_five_deliveries, b.pct_spend_fat_free_fav_store_last_five_deliveries, b.pct_spend_gluten_free_fav_store_last_five_deliveries, b.pct_spend_vegetarian_fav_store_last_five_deliveries
FROM cohort c LEFT JOIN basket_attributes b
  ON b.user_id = c.user_id AND b.ds = CAST(c.created_at_pt AS DATE) - 1
