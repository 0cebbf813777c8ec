WITH spans AS (
    SELECT DISTINCT record_id, event_time - to_seconds(duration) AS began, event_time AS ended
    FROM (
        SELECT *, try_cast(regexp_extract(members['duration'], '^-?[0-9]+$') AS BIGINT) AS duration
        FROM raw_decoded
        WHERE event_type = 'match'
    )
    WHERE event_time IS NOT NULL AND duration BETWEEN 1 AND 86400
),
clipped AS (
    SELECT record_id, hour_start, began >= hour_start AS is_start,
           greatest(began, hour_start) AS since,
           least(ended, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start
        FROM spans
    )
),
crowded AS (
    SELECT own.*, count(*) AS running
    FROM clipped own
    JOIN clipped other
      ON own.hour_start = other.hour_start AND other.since <= own.since AND own.since < other.until
    GROUP BY ALL
)
SELECT hour_start,
       count(*) FILTER (is_start) AS started,
       max(running) AS peak_running,
       sum(epoch_us(until) - epoch_us(since)) / 3.6e9 AS mean_running
FROM crowded
GROUP BY hour_start
