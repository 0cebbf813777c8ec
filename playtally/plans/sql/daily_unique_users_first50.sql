SELECT row_number() OVER (
           ORDER BY date NULLS FIRST, country NULLS FIRST, platform NULLS FIRST
       )::INTEGER AS row_no,
       *
FROM (
    SELECT event_time::DATE AS date, country, platform, count(DISTINCT user_id) AS distinct_users
    FROM raw_decoded
    WHERE event_type = 'init'
    GROUP BY ALL
)
QUALIFY row_no <= 50
