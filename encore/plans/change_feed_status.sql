-- Rows consumed up to 2023-02-15 00:00 UTC, rows pending after it, and the oldest pending.
SELECT TIMESTAMPTZ '2023-02-15 00:00:00+00' AS consumed_through,
       count(*) FILTER (WHERE landed_at <= TIMESTAMPTZ '2023-02-15 00:00:00+00') AS consumed_rows,
       count(*) FILTER (WHERE landed_at > TIMESTAMPTZ '2023-02-15 00:00:00+00') AS pending_rows,
       min(landed_at) FILTER (WHERE landed_at > TIMESTAMPTZ '2023-02-15 00:00:00+00') AS oldest_pending_at
FROM order_updates
