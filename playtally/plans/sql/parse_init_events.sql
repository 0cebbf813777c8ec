SELECT record_id, arrived_at, event_time, user_id, country, platform
FROM raw_decoded
WHERE event_type = 'init'
