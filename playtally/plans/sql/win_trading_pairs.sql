WITH sides AS (
    SELECT DISTINCT record_id, winner, duration,
           unnest([user_a, user_b]) AS player, unnest([user_b, user_a]) AS opponent
    FROM match_events
    WHERE user_a <> user_b AND winner IN (user_a, user_b)
)
SELECT player AS winner_id, opponent AS loser_id,
       count(*) AS match_count,
       count(*) FILTER (winner = player) AS wins,
       avg(duration) FILTER (duration > 0) AS mean_duration,
       count(*) / sum(count(*)) OVER (PARTITION BY opponent) AS loser_share
FROM sides
GROUP BY player, opponent
QUALIFY match_count >= 10 AND wins * 10 >= match_count * 9
