SELECT usable_time::DATE AS event_date,
       event_type,
       CASE country
           WHEN 'US' THEN 'United States'
           WHEN 'PT' THEN 'Portugal'
           WHEN 'GB' THEN 'United Kingdom'
           WHEN 'BR' THEN 'Brazil'
           WHEN 'FR' THEN 'France'
           WHEN 'DE' THEN 'Germany'
           WHEN 'IT' THEN 'Italy'
           WHEN 'ES' THEN 'Spain'
           ELSE country
       END AS country,
       CASE json_type(members['platform'])
           WHEN 'VARCHAR' THEN upper(replace(platform, 'ß', 'SS'))
           ELSE platform
       END AS platform,
       count(*) AS event_count
FROM raw_decoded
WHERE reason IS NULL AND usable_time IS NOT NULL
GROUP BY 1, 2, 3, 4
