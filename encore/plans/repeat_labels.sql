-- Documented label: some delivered order of the person strictly after the earliest one.
WITH delivered AS (
    SELECT DISTINCT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND o.order_id IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(ts) AS first_ts FROM delivered GROUP BY 1)
SELECT f.customer_unique_id,
       CASE WHEN count(DISTINCT CASE WHEN d.ts > f.first_ts THEN d.order_id END) > 0 THEN 1 ELSE 0 END
           AS is_repeat,
       count(DISTINCT CASE WHEN d.ts > f.first_ts THEN d.order_id END) AS orders_after_first
FROM firsts f JOIN delivered d ON d.customer_unique_id = f.customer_unique_id
GROUP BY f.customer_unique_id
