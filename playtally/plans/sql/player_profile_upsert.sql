WITH facts AS (
    SELECT DISTINCT 'init' AS kind, record_id, event_time, user_id,
           {country: country, platform: platform} AS init
    FROM init_events
    UNION ALL BY NAME
    SELECT DISTINCT 'purchase' AS kind, record_id, event_time, user_id, purchase_value
    FROM purchase_events
    UNION ALL BY NAME
    SELECT DISTINCT 'match' AS kind, record_id, event_time,
           unnest([user_a, user_b]) AS user_id,
           unnest([user_a_info.level_after_match, user_b_info.level_after_match]) AS level,
           unnest(['a', 'b']) AS seat
    FROM match_events
)
SELECT * EXCLUDE (init, last_level), init.country, init.platform, last_level
FROM (
    SELECT user_id,
           min(event_time) AS first_seen,
           max(event_time) AS last_seen,
           count(*) FILTER (kind = 'init') AS init_count,
           count(DISTINCT record_id) FILTER (kind = 'match') AS match_count,
           count(*) FILTER (kind = 'purchase') AS purchase_count,
           coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS revenue,
           any_value(init ORDER BY event_time DESC, record_id DESC) AS init,
           any_value(level ORDER BY event_time DESC, record_id DESC, seat) AS last_level
    FROM facts
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
