WITH pairings AS (
    SELECT game_tier,
           user_a_info.level_after_match AS level_a,
           user_b_info.level_after_match AS level_b,
           winner = if(level_a > level_b, user_a, user_b) AS higher_won,
           list_max([band FOR band IN [0, 1, 3, 6, 11, 21] IF band <= abs(level_a - level_b)])
               AS gap_from
    FROM match_events
    WHERE user_a <> user_b AND winner IN (user_a, user_b) AND level_a >= 0 AND level_b >= 0
)
SELECT game_tier, gap_from,
       count(*) AS match_count,
       count(*) / sum(count(*)) OVER (PARTITION BY game_tier) AS tier_share,
       CASE WHEN gap_from > 0 THEN avg(higher_won::INTEGER) END AS higher_win_rate
FROM pairings
GROUP BY game_tier, gap_from
