-- Distinct lines whose order id is in neither the export nor the feed.
SELECT order_id, order_item_id, any_value(seller_id) AS seller_id, any_value(price) AS price
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
  AND NOT EXISTS (SELECT 1 FROM order_updates u WHERE u.order_id = i.order_id)
GROUP BY order_id, order_item_id
