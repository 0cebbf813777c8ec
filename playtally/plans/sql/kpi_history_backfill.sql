WITH records AS (
    SELECT DISTINCT record_id, event_time, country, purchase_value, false AS is_match
    FROM purchase_events
    UNION ALL
    SELECT DISTINCT record_id, event_time, country, NULL, true FROM match_events
)
SELECT grain, date_trunc(grain, event_time) AS period_start,
       coalesce(country_name, country) AS country,
       count(*) FILTER (NOT is_match) AS total_purchases,
       sum(purchase_value) FILTER (isfinite(purchase_value)) AS revenue,
       count(*) FILTER (is_match) AS total_matches
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM records)
LEFT JOIN country_names ON country = country_code
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
