SELECT partition_no,
       count(*) AS records_in,
       count(*) - count(reason) AS enriched,
       count(reason) AS rejected,
       0::BIGINT AS lost,
       0::BIGINT AS doubled
FROM raw_decoded
GROUP BY partition_no
