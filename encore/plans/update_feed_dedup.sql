-- Every change of the feed once.
SELECT DISTINCT * FROM order_updates
