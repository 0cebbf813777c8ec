WITH seats AS (
    SELECT DISTINCT record_id, event_time,
           unnest(['a', 'b']) AS seat,
           unnest([user_a, user_b]) AS user_id,
           unnest([user_a_info, user_b_info]).level_after_match AS level
    FROM match_events
),
players AS (
    SELECT list(level ORDER BY event_time, record_id, seat) AS levels,
           list(epoch_us(event_time) ORDER BY event_time) AS micros
    FROM seats
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id
),
efforts AS (
    SELECT milestone, micros, list_position([level >= milestone FOR level IN levels], true) AS place
    FROM (SELECT unnest([5, 10, 20, 30, 50]) AS milestone)
    LEFT JOIN players ON levels[1] < milestone
)
SELECT milestone,
       count(micros) AS candidates,
       count(place) AS reached,
       quantile_disc(place::BIGINT - 1, 0.5) AS median_matches,
       quantile_disc((micros[place] - micros[1]) // 1000000, 0.5) AS median_seconds
FROM efforts
GROUP BY milestone
