WITH events AS (
    SELECT 'init' AS event_type, record_id, arrived_at, user_id FROM init_events
    UNION BY NAME
    SELECT 'in-app-purchase' AS event_type, record_id, arrived_at, user_id FROM purchase_events
    UNION BY NAME
    SELECT 'match' AS event_type, record_id, arrived_at, user_a AS user_id, user_b, winner,
           user_a_info.device AS device_a, user_b_info.device AS device_b
    FROM match_events
),
lapsed AS (
    SELECT player
    FROM (SELECT unnest([user_id, user_b]) AS player, arrived_at FROM events)
    GROUP BY player
    HAVING max(arrived_at) < TIMESTAMP '2025-02-15'
)
SELECT event_type, record_id,
       if(a.player IS NULL, user_id, NULL) AS user_id,
       if(b.player IS NULL, user_b, NULL) AS user_b,
       if(w.player IS NULL, winner, NULL) AS winner,
       if(a.player IS NULL, device_a, NULL) AS device_a,
       if(b.player IS NULL, device_b, NULL) AS device_b,
       coalesce(a.player, b.player, w.player) IS NOT NULL AS erased
FROM events
LEFT JOIN lapsed a ON a.player = user_id
LEFT JOIN lapsed b ON b.player = user_b
LEFT JOIN lapsed w ON w.player = winner
