SELECT i.* REPLACE (
    coalesce(country_name, country) AS country,
    upper(replace(platform, 'ß', 'SS')) AS platform
)
FROM init_events i
LEFT JOIN country_names ON country = country_code
