-- The ten sellers with most distinct lines, with distinct orders and revenue.
WITH lines AS (
    SELECT order_id, order_item_id, any_value(price) AS price, any_value(freight_value) AS freight_value,
           any_value(seller_id) AS seller_id
    FROM order_items GROUP BY order_id, order_item_id
),
s AS (
    SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
           CAST(sum(price) AS DECIMAL(22, 2)) AS revenue
    FROM lines GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, seller_id) AS INTEGER) AS rank,
       seller_id, lines, orders, revenue
FROM s ORDER BY rank LIMIT 10
