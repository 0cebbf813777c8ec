WITH records AS (
    SELECT *, count(*) AS copies FROM match_events GROUP BY ALL
),
flagged AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY event_time, country, user_a, user_b, user_a_info, user_b_info, winner,
                            game_tier, duration
               ORDER BY arrived_at, record_id
           ) > 1 AS is_resend,
           (user_a IS NOT NULL AND NOT EXISTS (FROM init_events WHERE user_id = user_a))
               OR (user_b IS NOT NULL AND NOT EXISTS (FROM init_events WHERE user_id = user_b))
               AS has_stranger
    FROM records
)
SELECT arrived_at::DATE AS arrival_date,
       sum(copies)::BIGINT AS row_count,
       count(*) AS match_count,
       count(*) FILTER (user_a = user_b) AS self_matches,
       count(winner) FILTER (winner IS DISTINCT FROM user_a AND winner IS DISTINCT FROM user_b)
           AS foreign_winners,
       count(*) FILTER (event_time > arrived_at + INTERVAL 60 SECOND) AS clocks_ahead,
       count(*) FILTER (has_stranger) AS unknown_players,
       count(*) FILTER (is_resend) AS resends
FROM flagged
GROUP BY ALL
