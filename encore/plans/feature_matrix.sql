-- Model inputs in fixed order with NULL as 0, and the label.
WITH features AS (
-- its basket and payments, and whether a delivered order came strictly later.
WITH delivered AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.order_purchase_timestamp AS ts,
           o.order_delivered_customer_date AS delivered_at,
           c.customer_unique_id, c.customer_city, c.customer_state
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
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

)
SELECT customer_unique_id,
       [coalesce(CAST(first_order_delivery_days AS DOUBLE), 0), coalesce(CAST(first_order_items_count AS DOUBLE), 0),
        coalesce(first_order_total_spend, 0), coalesce(first_order_avg_item_price, 0),
        coalesce(first_order_total_freight, 0), coalesce(CAST(first_order_payment_installments AS DOUBLE), 0)] AS features,
       CAST(is_repeat AS DOUBLE) AS label
FROM features
