SELECT user_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       count(*) AS purchases,
       coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS amount
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest([0, 1])) AS window_start
    FROM (SELECT DISTINCT user_id, event_time, product_id, purchase_value FROM purchase_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY user_id, window_start
HAVING count(*) >= 5
