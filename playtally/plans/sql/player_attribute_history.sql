WITH sightings AS (
    SELECT user_id, event_time, country, upper(replace(platform, 'ß', 'SS')) AS platform
    FROM init_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY record_id DESC) = 1
),
openings AS (
    SELECT *
    FROM sightings
    WINDOW own AS (PARTITION BY user_id ORDER BY event_time)
    QUALIFY row_number() OVER own = 1
         OR country IS DISTINCT FROM lag(country) OVER own
         OR platform IS DISTINCT FROM lag(platform) OVER own
)
SELECT user_id, row_number() OVER own AS version_no, country, platform,
       event_time AS valid_from, lead(event_time) OVER own AS valid_to
FROM openings
WINDOW own AS (PARTITION BY user_id ORDER BY event_time)
