SELECT window_start, window_end, count(*) AS total_purchases, sum(amount) AS total_revenue
FROM enriched_decoded
WHERE event_type = 'in-app-purchase' AND usable_time IS NOT NULL
GROUP BY ALL
