-- Daily sales per UTC purchase date, from the cleaned export.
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
o AS (SELECT *, CAST(order_purchase_timestamp AS DATE) AS sales_date FROM target WHERE order_purchase_timestamp IS NOT NULL),
counts AS (
    SELECT sales_date, count(*) AS orders, CAST(sum(is_delivered) AS BIGINT) AS delivered_orders,
           CAST(sum(is_canceled) AS BIGINT) AS canceled_orders,
           avg(delivery_days) AS avg_delivery_days
    FROM o GROUP BY 1
),
persons AS (
    SELECT o.sales_date, count(DISTINCT c.customer_unique_id) AS customers
    FROM o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1
),
money AS (
    SELECT o.sales_date, sum(l.price) AS revenue, sum(l.freight_value) AS freight
    FROM o JOIN lines l ON l.order_id = o.order_id WHERE o.is_canceled = 0 GROUP BY 1
)
SELECT counts.sales_date, counts.orders, CAST(coalesce(persons.customers, 0) AS BIGINT) AS customers,
       counts.delivered_orders, counts.canceled_orders,
       CAST(coalesce(money.revenue, 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(coalesce(money.freight, 0) AS DECIMAL(22, 2)) AS freight,
       counts.avg_delivery_days
FROM counts LEFT JOIN persons ON persons.sales_date = counts.sales_date
LEFT JOIN money ON money.sales_date = counts.sales_date
