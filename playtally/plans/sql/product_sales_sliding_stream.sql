SELECT opens AS window_start, opens + INTERVAL 15 MINUTE AS window_end, product_id,
       count(*) AS purchases, sum(amount) AS revenue
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, usable_time) - to_minutes(unnest([0, 5, 10])) AS opens,
           product_id, amount
    FROM enriched_decoded
    WHERE event_type = 'in-app-purchase' AND usable_time IS NOT NULL
)
GROUP BY ALL
