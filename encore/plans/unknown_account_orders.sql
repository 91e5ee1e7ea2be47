-- Order and account pairs whose account has no customers row.
SELECT o.order_id, o.customer_id, count(*) AS rows
FROM order_headers o
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
GROUP BY o.order_id, o.customer_id
