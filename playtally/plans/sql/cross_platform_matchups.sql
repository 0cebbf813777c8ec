WITH pairings AS (
    SELECT upper(replace(user_a_info.platform, 'ß', 'SS')) AS on_a,
           upper(replace(user_b_info.platform, 'ß', 'SS')) AS on_b,
           if(winner = user_a, on_a, on_b) AS winning
    FROM match_events
    WHERE user_a <> user_b AND winner IN (user_a, user_b) AND on_a IS NOT NULL AND on_b IS NOT NULL
)
SELECT least(on_a, on_b) AS platform_low, greatest(on_a, on_b) AS platform_high,
       count(*) AS match_count,
       avg((winning = least(on_a, on_b))::INTEGER) FILTER (on_a <> on_b) AS low_win_rate
FROM pairings
GROUP BY 1, 2
