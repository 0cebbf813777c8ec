WITH infos AS (
    SELECT record_id, parent, {
        coin_balance_after_match:
            try_cast(regexp_extract(info['coin-balance-after-match'], '^-?[0-9]+$') AS BIGINT),
        level_after_match:
            try_cast(regexp_extract(info['level-after-match'], '^-?[0-9]+$') AS BIGINT),
        device: info['device'] ->> '$',
        platform: info['platform'] ->> '$'
    } AS typed
    FROM (SELECT record_id, key AS parent FROM root_members WHERE json_type(value) = 'OBJECT')
    LEFT JOIN (
        SELECT record_id, parent, map(list(key), list(value)) AS info
        FROM nested_members
        GROUP BY ALL
    ) USING (record_id, parent)
)
SELECT DISTINCT 'history' AS source, * FROM match_events
UNION ALL
SELECT 'raw', e.record_id, arrived_at, event_time, country, user_a, user_b,
       a.typed AS user_a_info,
       b.typed AS user_b_info,
       members['winner'] ->> '$' AS winner,
       try_cast(regexp_extract(members['game-tier'], '^-?[0-9]+$') AS BIGINT) AS game_tier,
       try_cast(regexp_extract(members['duration'], '^-?[0-9]+$') AS BIGINT) AS duration
FROM raw_decoded e
LEFT JOIN infos a ON a.record_id = e.record_id AND a.parent = 'user-a-postmatch-info'
LEFT JOIN infos b ON b.record_id = e.record_id AND b.parent = 'user-b-postmatch-info'
WHERE event_type = 'match'
