WITH spans AS MATERIALIZED (
    SELECT row_number() OVER () AS id, user_a, user_b,
           event_time - to_seconds(duration) AS began, event_time AS ended
    FROM (SELECT DISTINCT user_a, user_b, event_time, duration FROM match_events)
    WHERE event_time IS NOT NULL AND duration BETWEEN 1 AND 86400
),
seats AS (
    SELECT id, began, ended, unnest(list_distinct([user_a, user_b])) AS user_id FROM spans
),
compared AS (
    SELECT own.user_id,
           count(*) > 1 AS is_overlapping,
           count(*) FILTER (other.began <= own.began) AS running
    FROM seats own
    JOIN seats other
      ON own.user_id = other.user_id AND other.began < own.ended AND own.began < other.ended
    GROUP BY own.user_id, own.id
)
SELECT user_id,
       count(*) AS match_count,
       count(*) FILTER (is_overlapping) AS overlapping_count,
       max(running) AS peak_running
FROM compared
GROUP BY user_id
HAVING peak_running > 1
