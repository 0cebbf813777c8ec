SELECT window_start, window_end, country, count(*) AS total_matches
FROM enriched_decoded
WHERE event_type = 'match' AND usable_time IS NOT NULL
GROUP BY ALL
