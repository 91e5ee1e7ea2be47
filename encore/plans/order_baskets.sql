-- Basket of every distinct order id of the export; orders without lines kept.
WITH ids AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL),
lines AS (
    SELECT order_id, order_item_id, any_value(price) AS price, any_value(freight_value) AS freight_value
    FROM order_items GROUP BY order_id, order_item_id
),
b AS (
    SELECT order_id, count(*) AS n, sum(price) AS spend, count(price) AS priced,
           sum(freight_value) AS freight
    FROM lines GROUP BY order_id
)
SELECT ids.order_id, CAST(coalesce(b.n, 0) AS BIGINT) AS items_count,
       CAST(b.spend AS DOUBLE) AS total_spend,
       CASE WHEN b.priced > 0 THEN CAST(b.spend AS DOUBLE) / b.priced END AS avg_item_price,
       CAST(b.freight AS DOUBLE) AS total_freight
FROM ids LEFT JOIN b ON b.order_id = ids.order_id
