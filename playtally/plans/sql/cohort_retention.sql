WITH users AS (
    SELECT min(event_time)::DATE AS cohort_date, list(event_time::DATE) AS days
    FROM init_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_date, day_no,
       count(*) AS cohort_size,
       count(*) FILTER (list_contains(days, cohort_date + day_no)) AS retained,
       retained / cohort_size AS retention
FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS day_no FROM users)
WHERE cohort_date + day_no <= (SELECT max(arrived_at)::DATE FROM init_events)
GROUP BY cohort_date, day_no
