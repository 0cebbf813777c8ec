WITH seats AS (
    SELECT DISTINCT record_id, event_time,
           unnest(['a', 'b']) AS seat,
           unnest([user_a, user_b]) AS user_id,
           unnest([user_a_info, user_b_info]).coin_balance_after_match::HUGEINT AS balance
    FROM match_events
),
changes AS (
    SELECT *,
           balance - lag(balance) OVER (PARTITION BY user_id ORDER BY event_time, record_id, seat)
               AS change
    FROM seats
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND balance IS NOT NULL
)
SELECT event_time::DATE AS date,
       count(DISTINCT user_id) AS players,
       sum(if(change > 0, change, 0))::BIGINT AS coins_gained,
       sum(if(change < 0, -change, 0))::BIGINT AS coins_lost,
       sum(if(change IS NULL, balance, 0))::BIGINT AS coins_entered,
       (sum(sum(coalesce(change, balance))) OVER (ORDER BY event_time::DATE))::BIGINT AS coins_held
FROM changes
GROUP BY event_time::DATE
