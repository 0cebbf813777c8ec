SELECT country,
       count(*) FILTER (kind = 'init') AS init_count,
       count(*) FILTER (kind = 'match') AS match_count,
       count(*) FILTER (kind = 'purchase') AS purchase_count,
       coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS revenue,
       min(arrived_at) AS first_arrival,
       min(country_name) AS suggested_name
FROM (
    SELECT 'purchase' AS kind, country, arrived_at, purchase_value FROM purchase_events
    UNION ALL SELECT 'init', country, arrived_at, NULL FROM init_events
    UNION ALL SELECT 'match', country, arrived_at, NULL FROM match_events
)
LEFT JOIN country_names ON country_code = upper(replace(trim(country, ' '), 'ß', 'SS'))
WHERE country IS NULL OR country NOT IN (SELECT country_code FROM country_names)
GROUP BY country
