WITH appearances AS (
    SELECT unnest(list_distinct([user_id, user_a, user_b])) AS user_id, usable_time, event_type
    FROM raw_decoded
    WHERE usable_time IS NOT NULL
),
marked AS (
    SELECT *, usable_time > lag(usable_time) OVER own + INTERVAL 1800 SECOND AS is_new
    FROM appearances
    WINDOW own AS (PARTITION BY user_id ORDER BY usable_time)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY usable_time) AS session
    FROM marked
)
SELECT user_id,
       min(usable_time) AS session_start,
       max(usable_time) AS last_event,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'match') AS match_count,
       count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count
FROM numbered
GROUP BY user_id, session
