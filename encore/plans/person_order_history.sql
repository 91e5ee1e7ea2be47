-- Lifetime summary per person over the cleaned export.
WITH target AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(year(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS order_year,
       CAST(month(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS order_month,
       CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
       CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS is_canceled,
       CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER)
           AS delivery_days
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY order_purchase_timestamp DESC NULLS LAST,
                     order_delivered_customer_date DESC NULLS LAST,
                     order_delivered_carrier_date DESC NULLS LAST,
                     order_approved_at DESC NULLS LAST, order_status DESC NULLS LAST,
                     customer_id DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
        FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    ) WHERE rn = 1
),
lines AS (
    SELECT order_id, order_item_id, any_value(price) AS price, any_value(freight_value) AS freight_value,
           any_value(seller_id) AS seller_id
    FROM order_items GROUP BY order_id, order_item_id
),
spend AS (SELECT order_id, sum(price) AS spend FROM lines GROUP BY 1)
SELECT c.customer_unique_id, count(*) AS orders, CAST(sum(t.is_delivered) AS BIGINT) AS delivered_orders,
       count(DISTINCT t.customer_id) AS accounts, min(t.order_purchase_timestamp) AS first_purchase,
       max(t.order_purchase_timestamp) AS last_purchase,
       CAST(coalesce(sum(CASE WHEN t.is_delivered = 1 THEN s.spend END), 0) AS DECIMAL(22, 2)) AS delivered_spend
FROM target t JOIN customers c ON c.customer_id = t.customer_id
LEFT JOIN spend s ON s.order_id = t.order_id
WHERE t.order_purchase_timestamp IS NOT NULL
GROUP BY 1
