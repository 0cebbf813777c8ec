SELECT window_start,
       count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT player) AS active_players
FROM (
    SELECT window_start, user_id, unnest([user_id, user_a, user_b]) AS player
    FROM enriched_decoded
    WHERE usable_time IS NOT NULL
)
GROUP BY ALL
