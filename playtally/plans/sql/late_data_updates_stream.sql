WITH kept AS (
    SELECT *, date_trunc('hour', arrived_at) AS delivery_hour
    FROM enriched_decoded
    WHERE event_type = 'in-app-purchase' AND usable_time <= arrived_at + INTERVAL 60 SECOND
    QUALIFY (window_end + INTERVAL 60 SECOND <= max(usable_time) OVER (
        ORDER BY delivery_hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )) IS NOT TRUE
)
SELECT delivery_hour, window_start,
       (sum(count(*)) OVER so_far)::BIGINT AS total_purchases,
       sum(sum(amount)) OVER so_far AS total_revenue
FROM kept
GROUP BY delivery_hour, window_start
WINDOW so_far AS (PARTITION BY window_start ORDER BY delivery_hour)
