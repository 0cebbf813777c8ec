WITH inits AS (
    SELECT user_id, event_time, upper(replace(platform, 'ß', 'SS')) AS platform
    FROM init_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY record_id DESC) = 1
)
SELECT p.event_time::DATE AS date, i.user_id IS NOT NULL AS attributed, platform,
       count(*) AS purchases,
       coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS revenue
FROM (SELECT DISTINCT * FROM purchase_events WHERE event_time IS NOT NULL) p
ASOF LEFT JOIN inits i ON p.user_id = i.user_id AND p.event_time >= i.event_time
GROUP BY ALL
