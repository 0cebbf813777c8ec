WITH clocked AS (
    SELECT event_type, window_end,
           max(usable_time) OVER earlier AS clock,
           max(usable_time) FILTER (usable_time <= arrived_at + INTERVAL 60 SECOND) OVER earlier
               AS guarded_clock
    FROM enriched_decoded
    WHERE event_type IN ('init', 'match', 'in-app-purchase') AND usable_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY event_type
        ORDER BY date_trunc('minute', arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT event_type, delay_seconds, guarded,
       count(*) AS event_count,
       count(*) FILTER (window_end <= if(guarded, guarded_clock, clock) - to_seconds(delay_seconds))
           AS lost_count
FROM (
    SELECT *, unnest([true, false]) AS guarded
    FROM (SELECT *, unnest([60, 300, 900, 3600]) AS delay_seconds FROM clocked)
)
GROUP BY event_type, delay_seconds, guarded
