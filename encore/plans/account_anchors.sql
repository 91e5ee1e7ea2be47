-- Earliest delivered purchase time of every account that has one, with its person.
SELECT c.customer_unique_id, o.customer_id, min(o.order_purchase_timestamp) AS first_order_date
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
GROUP BY c.customer_unique_id, o.customer_id
