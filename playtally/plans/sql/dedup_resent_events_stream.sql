WITH marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER copies + INTERVAL 600 SECOND AS is_new
    FROM raw_log
    WHERE payload IS NOT NULL
    WINDOW copies AS (PARTITION BY payload ORDER BY arrived_at, record_id)
),
chained AS (
    SELECT *,
           count(*) FILTER (is_new) OVER (PARTITION BY payload ORDER BY arrived_at, record_id)
               AS chain
    FROM marked
)
SELECT first(record_id ORDER BY arrived_at, record_id) AS record_id,
       min(arrived_at) AS arrived_at,
       count(*) AS copies
FROM chained
GROUP BY payload, chain
