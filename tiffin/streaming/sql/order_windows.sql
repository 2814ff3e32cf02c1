SELECT time_bucket(INTERVAL 15 MINUTE, update_ts) AS window_start, count(*) AS updates,
       count(DISTINCT object_id) AS orders,
       count(DISTINCT object_id) FILTER (final_status = 'CLOSED') AS closed_orders,
       count(DISTINCT object_id) FILTER (final_status = 'CANCELLED') AS cancelled_orders
FROM (SELECT DISTINCT object_id, update_ts, final_status FROM order_docs WHERE update_ts IS NOT NULL)
GROUP BY ALL
