-- Orders whose distinct payments differ from price plus freight of their distinct lines.
WITH ids AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL),
lines AS (
    SELECT order_id, order_item_id, any_value(price) AS price, any_value(freight_value) AS freight_value
    FROM order_items GROUP BY 1, 2
),
items AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS items_total
    FROM lines GROUP BY 1
),
pays AS (
    SELECT order_id, sum(v) AS paid_total FROM (
        SELECT order_id, payment_sequential, any_value(payment_value) AS v
        FROM order_payments GROUP BY 1, 2) GROUP BY 1
),
totals AS (
    SELECT ids.order_id, CAST(coalesce(items.items_total, 0) AS DECIMAL(22, 2)) AS items_total,
           CAST(coalesce(pays.paid_total, 0) AS DECIMAL(22, 2)) AS paid_total
    FROM ids LEFT JOIN items ON items.order_id = ids.order_id LEFT JOIN pays ON pays.order_id = ids.order_id
)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(22, 2)) AS difference
FROM totals WHERE items_total <> paid_total
