-- Ticks every 5 minutes with cancellations in the trailing 24 hours; fired above ten.
WITH cancels AS (
    SELECT order_id, min(updated_at) AS canceled_at FROM order_updates
    WHERE order_status = 'canceled' AND order_id IS NOT NULL GROUP BY order_id
),
ticks AS (
    SELECT DISTINCT (epoch_us(canceled_at) // 300000000) + k AS tick_index
    FROM cancels, range(1, 289) AS r(k)
),
counted AS (
    SELECT t.tick_index, count(*) AS n
    FROM ticks t JOIN cancels c
      ON epoch_us(c.canceled_at) >= t.tick_index * 300000000 - 86400000000
     AND epoch_us(c.canceled_at) < t.tick_index * 300000000
    GROUP BY t.tick_index
)
SELECT make_timestamptz(tick_index * 300000000) AS tick, n AS cancellations, n > 10 AS fired
FROM counted
