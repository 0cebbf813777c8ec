SELECT profile, event_type, field, rule, count(*) AS violations
FROM raw_checked
GROUP BY ALL
