-- One row per failing export row and failed check.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'missing_order_id' AS reason
FROM order_headers WHERE order_id IS NULL
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'missing_customer_id'
FROM order_headers WHERE customer_id IS NULL
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'missing_purchase_time'
FROM order_headers WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, 'unknown_status'
FROM order_headers
WHERE order_status IS NULL OR order_status NOT IN
    ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
