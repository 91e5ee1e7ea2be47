-- Per repeater: first delivered purchase, the next strictly later one, and the days between.
WITH delivered AS (
    SELECT DISTINCT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND o.order_id IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(ts) AS first_purchase FROM delivered GROUP BY 1)
SELECT f.customer_unique_id, f.first_purchase, min(d.ts) AS second_purchase,
       CAST(CAST(min(d.ts) AS DATE) - CAST(f.first_purchase AS DATE) AS INTEGER) AS days
FROM firsts f JOIN delivered d ON d.customer_unique_id = f.customer_unique_id AND d.ts > f.first_purchase
GROUP BY f.customer_unique_id, f.first_purchase
