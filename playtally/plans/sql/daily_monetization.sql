SELECT event_time::DATE AS date, country,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (is_purchase) AS payers,
       count(*) FILTER (is_purchase) AS purchases,
       coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS revenue,
       revenue / nullif(active_users, 0) AS arpdau,
       revenue / nullif(payers, 0) AS arppu,
       payers / nullif(active_users, 0) AS payer_share
FROM (
    SELECT DISTINCT record_id, event_time, country, user_id, purchase_value, true AS is_purchase
    FROM purchase_events
    UNION ALL
    SELECT record_id, event_time, country, user_id, NULL, false FROM init_events
)
WHERE event_time IS NOT NULL
GROUP BY 1, 2
