WITH players AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, game_tier, user_id,
           count(*) FILTER (user_id = winner) AS wins,
           count(*) AS match_count
    FROM (SELECT DISTINCT *, unnest([user_a, user_b]) AS user_id FROM match_events)
    WHERE event_time IS NOT NULL AND game_tier IS NOT NULL
      AND user_a <> user_b AND winner IN (user_a, user_b)
    GROUP BY ALL
)
SELECT week_start, game_tier,
       row_number() OVER (
           PARTITION BY week_start, game_tier ORDER BY wins DESC, match_count, user_id
       )::INTEGER AS place,
       user_id, wins, match_count
FROM players
WHERE wins > 0
QUALIFY place <= 10
