-- Each person's first delivered order across all of the person's accounts.
WITH delivered AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.order_purchase_timestamp,
           o.order_delivered_customer_date, c.customer_unique_id
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND o.order_id IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
)
SELECT customer_unique_id, customer_id, order_id, order_purchase_timestamp,
       order_delivered_customer_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                 ORDER BY order_purchase_timestamp, order_id,
                                          order_delivered_customer_date NULLS FIRST, customer_id) AS rn
    FROM delivered
) WHERE rn = 1
