SELECT record_id, user_id, init.id AS init_record_id, init.country, init.platform
FROM (
    SELECT record_id, user_id, event_type,
           last_value(
               CASE WHEN event_type = 'init' AND user_id IS NOT NULL
                    THEN {id: record_id, country: country, platform: platform} END IGNORE NULLS
           ) OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS init
    FROM raw_decoded
)
WHERE event_type = 'in-app-purchase'
