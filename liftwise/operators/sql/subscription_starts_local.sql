SELECT subscription_id, user_id, subscription_type, term_length,
       timezone('America/Los_Angeles', starts_on) AS starts_on_pt
FROM subscriptions
