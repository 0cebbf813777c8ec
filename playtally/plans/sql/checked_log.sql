-- Continues the decoded log with one row per profile, record and broken rule.
,
documented (event_type, parent, key, kind, required, minimum, max_length) AS (
    VALUES
        ('init', '', 'event-type', 'any', true, NULL, NULL),
        ('init', '', 'time', 'integer', true, 0, NULL),
        ('init', '', 'user-id', 'id', true, 0, 50),
        ('init', '', 'country', 'string', true, NULL, 100),
        ('init', '', 'platform', 'string', true, NULL, 100),
        ('in-app-purchase', '', 'event-type', 'any', true, NULL, NULL),
        ('in-app-purchase', '', 'time', 'integer', true, 0, NULL),
        ('in-app-purchase', '', 'purchase_value', 'number', true, 0, NULL),
        ('in-app-purchase', '', 'user-id', 'id', true, 0, 50),
        ('in-app-purchase', '', 'product-id', 'string', true, NULL, 100),
        ('match', '', 'event-type', 'any', true, NULL, NULL),
        ('match', '', 'time', 'integer', true, 0, NULL),
        ('match', '', 'user-a', 'string', true, NULL, 50),
        ('match', '', 'user-b', 'string', true, NULL, 50),
        ('match', '', 'user-a-postmatch-info', 'object', true, NULL, NULL),
        ('match', '', 'user-b-postmatch-info', 'object', false, NULL, NULL),
        ('match', '', 'winner', 'string', true, NULL, 50),
        ('match', '', 'game-tier', 'integer', true, 5, NULL),
        ('match', '', 'duration', 'integer', true, 0, NULL)
    UNION ALL
    SELECT 'match', unnest(['user-a-postmatch-info', 'user-b-postmatch-info']), *
    FROM (
        VALUES
            ('coin-balance-after-match', 'integer', true, 0, NULL),
            ('level-after-match', 'integer', true, 0, NULL),
            ('device', 'string', true, NULL, 200),
            ('platform', 'string', true, NULL, 10)
    )
),
rules AS (
    SELECT 'documented' AS profile, * FROM documented
    UNION ALL
    SELECT 'emitted', * REPLACE (if(key = 'game-tier', 1, minimum) AS minimum) FROM documented
    UNION ALL
    SELECT 'emitted', unnest(['match', 'in-app-purchase']), '', 'country', 'any', false, NULL, NULL
),
checked_objects AS MATERIALIZED (
    SELECT profile, record_id, event_type, parent
    FROM (
        SELECT record_id, '' AS parent FROM raw_decoded
        UNION ALL
        SELECT record_id, key FROM root_members WHERE json_type(value) = 'OBJECT' AND key <> ''
    )
    JOIN raw_decoded USING (record_id)
    JOIN (SELECT DISTINCT profile, event_type, parent FROM rules) USING (event_type, parent)
),
present AS (
    SELECT *
    FROM checked_objects
    JOIN (
        SELECT record_id, '' AS parent, key, value FROM root_members
        UNION ALL
        SELECT * FROM nested_members WHERE parent <> ''
    ) USING (record_id, parent)
),
expected AS (
    SELECT * FROM checked_objects JOIN rules USING (profile, event_type, parent)
),
raw_checked AS (
    SELECT DISTINCT
        profile, record_id, event_type,
        if(parent = '', key, parent || '.' || key) AS field,
        CASE WHEN kind IS NULL THEN 'extra'
             WHEN value IS NULL THEN if(required, 'missing', NULL)
             WHEN kind = 'any' OR (kind = 'object' AND json_type(value) = 'OBJECT') THEN NULL
             WHEN kind IN ('string', 'id') AND json_type(value) = 'VARCHAR'
                 THEN if(length(value ->> '$') BETWEEN 1 AND max_length, NULL, 'length')
             WHEN (kind IN ('integer', 'id') AND regexp_full_match(value, '-?[0-9]+'))
               OR (kind = 'number' AND json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
                 THEN if(try_cast(value::VARCHAR AS DOUBLE) < minimum, 'range', NULL)
             ELSE 'type'
        END AS rule
    FROM expected
    FULL JOIN present USING (profile, record_id, event_type, parent, key)
    WHERE rule IS NOT NULL
    UNION ALL
    SELECT unnest(['documented', 'emitted']), record_id, NULL, 'event-type', 'enum'
    FROM raw_decoded
    WHERE is_event AND (event_type IN ('init', 'match', 'in-app-purchase')) IS NOT TRUE
)
