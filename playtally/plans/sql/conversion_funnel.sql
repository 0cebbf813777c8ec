WITH starts AS (
    SELECT user_id, event_time AS began, event_time + INTERVAL 168 HOUR AS deadline,
           upper(replace(platform, 'ß', 'SS')) AS platform
    FROM init_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, record_id) = 1
),
plays AS (
    SELECT user_id, deadline, min(event_time) AS played_at
    FROM starts
    JOIN (SELECT event_time, unnest([user_a, user_b]) AS user_id FROM match_events) USING (user_id)
    WHERE event_time >= began AND event_time < deadline
    GROUP BY ALL
),
payments AS (
    SELECT user_id, min(event_time) AS paid_at
    FROM plays
    JOIN purchase_events USING (user_id)
    WHERE event_time >= played_at AND event_time < deadline
    GROUP BY ALL
)
SELECT date_trunc('week', began)::DATE AS cohort_week, platform,
       count(*) AS started, count(played_at) AS played, count(paid_at) AS paid,
       avg((epoch_us(paid_at) - epoch_us(began)) / 1e6) AS mean_seconds_to_pay
FROM starts
LEFT JOIN plays USING (user_id)
LEFT JOIN payments USING (user_id)
GROUP BY ALL
