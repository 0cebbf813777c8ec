WITH series AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(arrived_at)), max(arrived_at), INTERVAL 1 MINUTE
    )) AS window_start
    FROM enriched_log
),
counted AS (
    SELECT window_start, count(record_id) AS purchases
    FROM series
    LEFT JOIN (FROM enriched_decoded WHERE event_type = 'in-app-purchase') USING (window_start)
    GROUP BY ALL
),
compared AS (
    SELECT *,
           avg(purchases) OVER baseline AS baseline_mean,
           30 * purchases - sum(purchases) OVER baseline AS distance,
           30 * sum(purchases * purchases) OVER baseline
               - sum(purchases) OVER baseline * sum(purchases) OVER baseline AS spread
    FROM counted
    WINDOW baseline AS (ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline = 30
)
SELECT window_start, purchases, baseline_mean, sqrt(spread) / 30 AS baseline_stddev,
       CASE WHEN distance * distance <= 9 * spread THEN 'normal'
            WHEN distance > 0 THEN 'spike'
            ELSE 'drop' END AS status
FROM compared
