SELECT record_id, arrived_at, reason, octet_length(payload) AS payload_bytes
FROM raw_decoded
WHERE reason IS NOT NULL
