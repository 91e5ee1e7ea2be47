-- The cleaned export with the feed rows purchased after the export's latest purchase merged.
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
source AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(year(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS order_year,
       CAST(month(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS order_month,
       CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
       CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS is_canceled,
       CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER)
           AS delivery_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM order_updates WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp > (SELECT max(order_purchase_timestamp) FROM order_headers)
    ) WHERE rn = 1
)
SELECT coalesce(t.order_id, s.order_id) AS order_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN s.order_id IS NOT NULL THEN s.order_status ELSE t.order_status END AS order_status,
       CASE WHEN s.order_id IS NOT NULL THEN s.order_purchase_timestamp ELSE t.order_purchase_timestamp END AS order_purchase_timestamp,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_approved_at ELSE s.order_approved_at END AS order_approved_at,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_delivered_carrier_date ELSE s.order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN s.order_id IS NOT NULL THEN s.order_delivered_customer_date ELSE t.order_delivered_customer_date END AS order_delivered_customer_date,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_estimated_delivery_date ELSE s.order_estimated_delivery_date END AS order_estimated_delivery_date,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_year ELSE s.order_year END AS order_year,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_month ELSE s.order_month END AS order_month,
       CASE WHEN s.order_id IS NOT NULL THEN s.is_delivered ELSE t.is_delivered END AS is_delivered,
       CASE WHEN s.order_id IS NOT NULL THEN s.is_canceled ELSE t.is_canceled END AS is_canceled,
       CASE WHEN s.order_id IS NOT NULL THEN s.delivery_days ELSE t.delivery_days END AS delivery_days
FROM target t FULL OUTER JOIN source s ON s.order_id = t.order_id
