SELECT window_start, window_end, country, sum(amount) AS country_revenue
FROM enriched_decoded
WHERE event_type = 'in-app-purchase' AND usable_time IS NOT NULL
GROUP BY ALL
