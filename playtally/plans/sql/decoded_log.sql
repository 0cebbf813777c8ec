-- One row per log record. `members` maps each root key to its last JSON value.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM $LOG_log
),
documents AS MATERIALIZED (
    SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text::JSON END AS document FROM texts
),
root_members AS MATERIALIZED (
    SELECT record_id, key, arg_max(value, id) AS value
    FROM documents, json_each(document)
    WHERE json_type(document) = 'OBJECT'
    GROUP BY ALL
),
nested_members AS (
    SELECT record_id, root.key AS parent, child.key, arg_max(child.value, child.id) AS value
    FROM root_members root, json_each(root.value) child
    WHERE json_type(root.value) = 'OBJECT'
    GROUP BY 1, 2, 3
),
$LOG_decoded AS MATERIALIZED (
    SELECT
        record_id, partition_no, arrived_at, payload, members,
        coalesce(json_type(document) = 'OBJECT', false) AS is_event,
        members['event-type'] ->> '$' AS event_type,
        members['user-id'] ->> '$' AS user_id,
        members['user-a'] ->> '$' AS user_a,
        members['user-b'] ->> '$' AS user_b,
        members['country'] ->> '$' AS country,
        members['platform'] ->> '$' AS platform,
        members['product-id'] ->> '$' AS product_id,
        try_cast(regexp_extract(members['time'], '^-?[0-9]+$') AS BIGINT) AS time_seconds,
        try_cast(members['purchase_value']::VARCHAR AS DOUBLE) AS purchase_value,
        CASE WHEN isfinite(purchase_value) THEN purchase_value END AS amount,
        CASE WHEN time_seconds BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(time_seconds * 1000000) END AS event_time,
        CASE WHEN time_seconds >= 0 THEN event_time END AS usable_time,
        date_trunc('minute', usable_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        CASE WHEN document IS NULL THEN 'malformed_json'
             WHEN NOT is_event THEN 'not_an_object'
             WHEN list_bool_or([
                 CASE json_type(info)
                     WHEN 'OBJECT' THEN false
                     WHEN 'VARCHAR' THEN contains(info ->> '$', 'platform')
                     WHEN 'ARRAY' THEN list_contains(info ->> '$[*]', 'platform')
                     ELSE info IS NOT NULL
                 END
                 FOR info IN [members['user-a-postmatch-info'], members['user-b-postmatch-info']]
             ]) THEN 'nested_not_object'
             WHEN json_type(members['country']) IN ('OBJECT', 'ARRAY') THEN 'country_not_scalar'
        END AS reason
    FROM documents
    LEFT JOIN (
        SELECT record_id, map(list(key), list(value)) AS members FROM root_members GROUP BY ALL
    ) USING (record_id)
)
