WITH spends AS (
    SELECT sum(if(isfinite(purchase_value), round(purchase_value * 100), 0)::HUGEINT) AS spend
    FROM (SELECT DISTINCT * FROM purchase_events WHERE user_id IS NOT NULL)
    GROUP BY user_id
    HAVING spend > 0
),
ranked AS (
    SELECT spend,
           ceil(100 * row_number() OVER (ORDER BY spend DESC) / count(*) OVER ())::INTEGER
               AS top_percent
    FROM spends
)
SELECT top_percent,
       count(*) AS payers,
       sum(spend)::BIGINT AS revenue_cents,
       min(spend)::BIGINT AS min_spend_cents,
       sum(sum(spend)) OVER (ORDER BY top_percent) / sum(sum(spend)) OVER () AS cumulative_share
FROM ranked
GROUP BY top_percent
