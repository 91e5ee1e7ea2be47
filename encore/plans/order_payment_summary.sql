-- Greatest payment type and most installments of every distinct order id of the export.
WITH ids AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL)
SELECT ids.order_id, max(p.payment_type) AS payment_type,
       max(p.payment_installments) AS payment_installments
FROM ids LEFT JOIN order_payments p ON p.order_id = ids.order_id
GROUP BY ids.order_id
