WITH numbered AS (
    SELECT user_id, user_id = winner AS won,
           row_number() OVER (PARTITION BY user_id ORDER BY event_time, record_id) AS overall,
           row_number() OVER (PARTITION BY user_id, won ORDER BY event_time, record_id) AS alike
    FROM (SELECT DISTINCT *, unnest([user_a, user_b]) AS user_id FROM match_events)
    WHERE event_time IS NOT NULL AND user_a <> user_b AND winner IN (user_a, user_b)
),
runs AS (
    SELECT user_id, won, count(*) AS size, max(overall) AS ends_at
    FROM numbered
    GROUP BY user_id, won, overall - alike
)
SELECT user_id,
       sum(if(won, size, 0))::BIGINT AS wins,
       sum(if(won, 0, size))::BIGINT AS losses,
       max(if(won, size, 0)) AS longest_win_streak,
       max(if(won, 0, size)) AS longest_loss_streak,
       arg_max(if(won, size, -size), ends_at) AS current_streak
FROM runs
GROUP BY user_id
