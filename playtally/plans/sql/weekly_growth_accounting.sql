WITH active AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_id) AS first_week
    FROM (
        SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week_start
        FROM init_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    )
)
SELECT week_start,
       count(first_week) AS active_users,
       count(*) FILTER (first_week = week_start) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returned_users,
       count(*) FILTER (first_week IS NULL) AS lapsed_users
FROM active
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
    USING (user_id, week_start)
GROUP BY week_start
