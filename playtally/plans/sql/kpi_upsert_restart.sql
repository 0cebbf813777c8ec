SELECT window_start, country,
       count(*) FILTER (event_type = 'in-app-purchase') AS total_purchases,
       sum(amount) FILTER (event_type = 'in-app-purchase') AS revenue,
       count(*) FILTER (event_type = 'match') AS total_matches
FROM enriched_decoded
WHERE event_type IN ('in-app-purchase', 'match') AND usable_time IS NOT NULL
GROUP BY ALL
