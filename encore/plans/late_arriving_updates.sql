-- Per landing day: changes, those landed more than a day late, and the longest delay in hours.
WITH changes AS (SELECT DISTINCT * FROM order_updates)
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(updated_at) > 86400000000) AS late_rows,
       max((epoch_us(landed_at) - epoch_us(updated_at)) / 3600000000.0) AS max_delay_hours
FROM changes GROUP BY 1
