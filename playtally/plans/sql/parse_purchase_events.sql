SELECT record_id, arrived_at, event_time, user_id, country, product_id, purchase_value
FROM raw_decoded
WHERE event_type = 'in-app-purchase'
