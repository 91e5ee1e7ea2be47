-- The cleaned order table of the initial load: one row per order id of the export.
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
)
SELECT * FROM target
