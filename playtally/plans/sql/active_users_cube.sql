SELECT date, grouping(country) = 1 AS all_countries, grouping(platform) = 1 AS all_platforms,
       country, platform, count(DISTINCT user_id) AS distinct_users
FROM (
    SELECT event_time::DATE AS date, coalesce(country_name, country) AS country,
           upper(replace(platform, 'ß', 'SS')) AS platform, user_id
    FROM init_events
    LEFT JOIN country_names ON country = country_code
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY date, CUBE (country, platform)
