-- Order ids on two or more export rows, with distinct whole rows and statuses.
WITH rows AS (SELECT * FROM order_headers WHERE order_id IS NOT NULL)
SELECT order_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rows r2 WHERE r2.order_id = r.order_id)) AS distinct_rows,
       count(DISTINCT order_status) AS statuses
FROM rows r GROUP BY order_id HAVING count(*) >= 2
