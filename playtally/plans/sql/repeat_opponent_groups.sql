WITH RECURSIVE links AS (
    SELECT player, opponent
    FROM (
        SELECT record_id, unnest([user_a, user_b]) AS player, unnest([user_b, user_a]) AS opponent
        FROM match_events
        WHERE user_a <> user_b
    )
    GROUP BY ALL
    HAVING count(DISTINCT record_id) >= 3
),
reached (user_id, origin) AS (
    SELECT player, player FROM links GROUP BY player HAVING player < min(opponent)
    UNION
    SELECT opponent, origin FROM reached JOIN links ON player = user_id WHERE origin < opponent
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
JOIN (SELECT player AS user_id, count(*) AS link_count FROM links GROUP BY player) USING (user_id)
