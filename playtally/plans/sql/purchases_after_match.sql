WITH sides AS (
    SELECT DISTINCT record_id AS match_id, event_time AS ended, game_tier,
           unnest([winner, if(winner = user_a, user_b, user_a)]) AS user_id,
           unnest(['win', 'loss']) AS outcome
    FROM match_events
    WHERE event_time IS NOT NULL AND user_a <> user_b AND winner IN (user_a, user_b)
),
credited AS (
    SELECT record_id, match_id, outcome, purchase_value
    FROM purchase_events
    JOIN sides USING (user_id)
    WHERE event_time BETWEEN ended AND ended + INTERVAL 300 SECOND
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ended DESC, match_id DESC) = 1
)
SELECT game_tier, outcome,
       count(DISTINCT match_id) AS results,
       count(DISTINCT match_id) FILTER (record_id IS NOT NULL) AS converted,
       count(record_id) AS purchases,
       coalesce(sum(purchase_value) FILTER (isfinite(purchase_value)), 0) AS revenue
FROM sides
LEFT JOIN credited USING (match_id, outcome)
GROUP BY ALL
