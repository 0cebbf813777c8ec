WITH fields AS (
    SELECT DISTINCT record_id, field,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type(value)) END AS json_type
    FROM (
        SELECT record_id, key AS field, value FROM root_members
        UNION ALL
        SELECT record_id, parent || '.' || key, value FROM nested_members
    )
),
typed AS (
    SELECT record_id, arrived_at,
           CASE json_type(members['event-type']) WHEN 'VARCHAR' THEN event_type END AS named_type,
           count(*) OVER (PARTITION BY named_type) AS of_type
    FROM raw_decoded
    WHERE is_event
)
SELECT named_type AS event_type, field, json_type,
       count(*) AS event_count,
       count(*) / max(of_type) AS share,
       min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival
FROM fields
JOIN typed USING (record_id)
GROUP BY ALL
