WITH kept AS (
    SELECT *,
           max(usable_time) OVER (
               ORDER BY date_trunc('hour', arrived_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
           ) - INTERVAL 60 SECOND AS watermark,
           max(usable_time) OVER () - INTERVAL 60 SECOND AS last_watermark
    FROM enriched_decoded
    WHERE event_type = 'match' AND usable_time <= arrived_at + INTERVAL 60 SECOND
)
SELECT window_start, window_end, country, count(*) AS total_matches
FROM kept
WHERE (window_end <= watermark) IS NOT TRUE AND window_end <= last_watermark
GROUP BY ALL
