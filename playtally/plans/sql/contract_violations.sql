SELECT record_id, event_type, field, rule
FROM raw_checked
WHERE profile = 'documented'
