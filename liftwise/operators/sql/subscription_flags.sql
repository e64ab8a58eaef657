WITH cohort AS (SELECT DISTINCT user_id, created_at_pt FROM exposures)
SELECT c.user_id, c.created_at_pt,
  max(CAST(s.subscription_type = 'paid' AND s.term_length = 'year' AS INTEGER)) AS past_annual,
  max(CAST(s.subscription_type = 'paid' AND s.term_length IN ('month', 'three months', 'six months') AS INTEGER)) AS past_monthly,
  max(CAST(s.subscription_type = 'free' AS INTEGER)) AS past_trial
FROM cohort c JOIN subscriptions s
  ON s.user_id = c.user_id AND timezone('America/Los_Angeles', s.starts_on) < c.created_at_pt
GROUP BY c.user_id, c.created_at_pt
