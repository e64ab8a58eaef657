SELECT user_id, days_signup_to_activation,
  max(coalesce(activation_warehouse_name, 'X')) AS activation_warehouse_name,
  max(coalesce(email_domain, 'X')) AS email_domain,
  max(coalesce(attrb_activation_channel, 'X')) AS attrb_activation_channel,
  max(coalesce(activation_platform, 'X')) AS activation_platform,
  max(coalesce(activation_region_id, -1)) AS activation_region_name
FROM activations GROUP BY user_id, days_signup_to_activation
