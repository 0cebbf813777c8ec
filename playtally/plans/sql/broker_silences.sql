WITH silences AS (
    SELECT arrived_at AS silent_from,
           lead(arrived_at) OVER (ORDER BY arrived_at) AS resumed_at,
           (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
           greatest(date_trunc('minute', silent_from) - INTERVAL 60 MINUTE, min(arrived_at) OVER ())
               AS since,
           date_trunc('minute', resumed_at) + INTERVAL 61 MINUTE AS horizon,
           least(horizon, max(arrived_at) OVER ()) AS until
    FROM raw_log
    QUALIFY silent_seconds >= 120
),
measured AS (
    SELECT silences.*, count(*) AS records
    FROM silences JOIN raw_log ON arrived_at >= since AND arrived_at < horizon
    GROUP BY ALL
)
SELECT silent_from, resumed_at, silent_seconds,
       silent_seconds * records
           / greatest((epoch_us(until) - epoch_us(since)) / 1e6 - silent_seconds, 60)
           AS expected_records,
       expected_records >= 15 AS is_stall
FROM measured
