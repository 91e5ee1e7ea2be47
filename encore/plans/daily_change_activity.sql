-- Per UTC day of change: changes, orders, and orders created, delivered or canceled that day.
WITH changes AS (SELECT DISTINCT * FROM order_updates)
SELECT CAST(updated_at AS DATE) AS day, count(*) AS changes, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'created') AS new_orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') AS canceled
FROM changes GROUP BY 1
