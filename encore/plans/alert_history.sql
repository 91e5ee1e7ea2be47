-- Every 5-minute evaluation over the feed's span, zero counts included, newest first.
WITH cancels AS (
    SELECT order_id, min(updated_at) AS canceled_at FROM order_updates
    WHERE order_status = 'canceled' AND order_id IS NOT NULL GROUP BY order_id
),
span AS (
    SELECT epoch_us(min(updated_at)) // 300000000 + 1 AS first_tick,
           CAST(ceil(epoch_us(max(updated_at)) / 300000000.0) AS BIGINT) AS last_tick
    FROM order_updates
),
ticks AS (SELECT range AS tick_index FROM span, range(span.first_tick, span.last_tick + 1)),
counted AS (
    SELECT t.tick_index, count(c.order_id) AS n
    FROM ticks t LEFT JOIN cancels c
      ON epoch_us(c.canceled_at) >= t.tick_index * 300000000 - 86400000000
     AND epoch_us(c.canceled_at) < t.tick_index * 300000000
    GROUP BY t.tick_index
)
SELECT 'high_cancellation_alert' AS alert_name, make_timestamptz(tick_index * 300000000) AS evaluated_at,
       CAST(n AS BIGINT) AS cancellations, n > 10 AS fired
FROM counted ORDER BY evaluated_at DESC
