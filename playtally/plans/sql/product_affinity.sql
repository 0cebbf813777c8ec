WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM purchase_events)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM owned) / (a.buyers * b.buyers) AS lift
FROM owned a
JOIN owned b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3
