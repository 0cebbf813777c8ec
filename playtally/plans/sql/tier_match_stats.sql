WITH tiers AS (
    SELECT game_tier,
           count(*) AS match_count,
           len(list_distinct(list(user_a) || list(user_b))) AS players,
           count(*) FILTER (duration > 0) AS timed_count,
           avg(duration) FILTER (duration > 0) AS mean_duration,
           list(duration ORDER BY duration) FILTER (duration > 0) AS durations
    FROM match_events
    GROUP BY game_tier
)
SELECT * EXCLUDE (durations),
       durations[(50 * timed_count + 99) // 100] AS p50_duration,
       durations[(90 * timed_count + 99) // 100] AS p90_duration,
       durations[(99 * timed_count + 99) // 100] AS p99_duration
FROM tiers
