SELECT record_id, event_type, time_seconds, purchase_value, user_id, country, platform, product_id,
       event_time, event_time::DATE AS event_date
FROM raw_decoded
