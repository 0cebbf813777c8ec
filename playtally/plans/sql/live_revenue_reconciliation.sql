WITH purchases AS (
    SELECT *,
           row_number() OVER (PARTITION BY payload ORDER BY arrived_at, record_id) = 1 AS settled,
           max(usable_time) FILTER (reason IS NULL AND usable_time <= arrived_at + INTERVAL 1 MINUTE)
               OVER (
                   ORDER BY date_trunc('minute', arrived_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
               ) - INTERVAL 1 MINUTE AS watermark,
           reason IS NULL AND coalesce(window_end > watermark, true) AS live
    FROM raw_decoded
    WHERE event_type = 'in-app-purchase' AND usable_time IS NOT NULL
)
SELECT date_trunc('hour', usable_time) AS hour_start,
       count(*) FILTER (live) AS live_count,
       coalesce(sum(amount) FILTER (live), 0) AS live_revenue,
       count(*) FILTER (settled AND NOT live) AS missed_count,
       coalesce(sum(amount) FILTER (settled AND NOT live), 0) AS missed_revenue,
       count(*) FILTER (live AND NOT settled) AS doubled_count,
       coalesce(sum(amount) FILTER (live AND NOT settled), 0) AS doubled_revenue,
       count(*) FILTER (settled) AS settled_count,
       coalesce(sum(amount) FILTER (settled), 0) AS settled_revenue
FROM purchases
GROUP BY hour_start
