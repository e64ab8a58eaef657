SELECT * FROM deliveries
WHERE delivery_state = 'delivered' AND delivery_created_date_time_pt >= TIMESTAMP '2019-01-01 00:00:00'
