SELECT week_start, country,
       row_number() OVER (
           PARTITION BY week_start, country ORDER BY revenue_cents DESC, product_id
       )::INTEGER AS place,
       product_id, revenue_cents, purchases, buyers
FROM (
    SELECT date_trunc('week', event_time)::DATE AS week_start, country, product_id,
           sum(if(isfinite(purchase_value), round(purchase_value * 100), 0)::HUGEINT)::BIGINT
               AS revenue_cents,
           count(*) AS purchases,
           count(DISTINCT user_id) AS buyers
    FROM (SELECT DISTINCT * FROM purchase_events)
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
