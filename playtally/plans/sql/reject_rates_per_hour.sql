SELECT date_trunc('hour', arrived_at) AS hour_start,
       count(*) AS records,
       count(*) FILTER (reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (reason = 'not_an_object') AS not_an_object,
       count(*) FILTER (reason = 'nested_not_object') AS nested_not_object,
       count(*) FILTER (reason = 'country_not_scalar') AS country_not_scalar,
       count(reason) / count(*) AS rejected_share
FROM raw_decoded
GROUP BY ALL
