WITH starts AS (
    SELECT user_id, min(event_time) AS began, unnest([1, 7, 14, 30, 60]) AS horizon_days
    FROM init_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
SELECT date_trunc('week', began)::DATE AS cohort_week, horizon_days,
       count(DISTINCT s.user_id) AS cohort_size,
       count(DISTINCT p.user_id) AS payers,
       coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS revenue,
       revenue / cohort_size AS ltv
FROM starts s
LEFT JOIN (SELECT DISTINCT * FROM purchase_events) p
    ON p.user_id = s.user_id AND event_time >= began AND event_time < began + to_days(horizon_days)
GROUP BY 1, 2
