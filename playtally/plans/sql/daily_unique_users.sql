SELECT event_time::DATE AS date, country, platform, count(DISTINCT user_id) AS distinct_users
FROM raw_decoded
WHERE event_type = 'init'
GROUP BY ALL
