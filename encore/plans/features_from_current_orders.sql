-- The documented feature table over the cleaned orders after the whole feed is merged.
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
        FROM order_updates WHERE order_id IS NOT NULL AND customer_id IS NOT NULL 
    ) WHERE rn = 1
),
current_orders AS (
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
),
-- its basket and payments, and whether a delivered order came strictly later.
delivered AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.order_purchase_timestamp AS ts,
           o.order_delivered_customer_date AS delivered_at,
           c.customer_unique_id, c.customer_city, c.customer_state
    FROM current_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND o.order_id IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_unique_id
                              ORDER BY ts, order_id, delivered_at NULLS FIRST, customer_id) AS rn,
           max(ts) OVER (PARTITION BY customer_unique_id) AS last_ts
    FROM delivered
),
lines AS (
    SELECT order_id, order_item_id, any_value(price) AS price, any_value(freight_value) AS freight_value
    FROM order_items GROUP BY order_id, order_item_id
),
baskets AS (
    SELECT order_id, count(*) AS n, sum(price) AS spend, count(price) AS priced,
           sum(freight_value) AS freight
    FROM lines GROUP BY order_id
),
pays AS (
    SELECT order_id, max(payment_type) AS ptype, max(payment_installments) AS inst
    FROM order_payments GROUP BY order_id
)
SELECT r.customer_unique_id, r.customer_id, r.customer_city, r.customer_state,
       r.ts AS first_order_date,
       CAST(CAST(r.delivered_at AS DATE) - CAST(r.ts AS DATE) AS INTEGER) AS first_order_delivery_days,
       CAST(coalesce(b.n, 0) AS BIGINT) AS first_order_items_count,
       CAST(b.spend AS DOUBLE) AS first_order_total_spend,
       CASE WHEN b.priced > 0 THEN CAST(b.spend AS DOUBLE) / b.priced END AS first_order_avg_item_price,
       CAST(b.freight AS DOUBLE) AS first_order_total_freight,
       p.ptype AS first_order_payment_type,
       p.inst AS first_order_payment_installments,
       CASE WHEN r.last_ts > r.ts THEN 1 ELSE 0 END AS is_repeat
FROM ranked r
LEFT JOIN baskets b ON b.order_id = r.order_id
LEFT JOIN pays p ON p.order_id = r.order_id
WHERE r.rn = 1
