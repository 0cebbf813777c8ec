SELECT date, country, platform,
       count(user_id) AS distinct_users,
       min(first_day) AS first_load,
       coalesce(max(first_day) FILTER (user_id IS NOT NULL), min(first_day)) AS last_change
FROM (
    SELECT event_time::DATE AS date, country, platform, user_id, min(arrived_at::DATE) AS first_day
    FROM raw_decoded
    WHERE event_type = 'init'
    GROUP BY ALL
)
GROUP BY ALL
