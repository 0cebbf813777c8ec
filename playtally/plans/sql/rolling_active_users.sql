WITH visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM init_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT date,
       count(DISTINCT user_id) FILTER (day = date) AS dau,
       count(DISTINCT user_id) FILTER (day > date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT day AS date FROM visits)
JOIN visits ON day BETWEEN date - 29 AND date
GROUP BY date
