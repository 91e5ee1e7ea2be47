-- Export rows purchased strictly after 2022-12-01 00:00 UTC, unchanged.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM order_headers WHERE order_purchase_timestamp > TIMESTAMPTZ '2022-12-01 00:00:00+00'
