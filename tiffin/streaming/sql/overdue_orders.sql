SELECT *, if(finished_ts IS NULL, 'still_open', 'finished_late') AS state
FROM (
    SELECT object_id AS order_key, min(order_date) AS placed_ts,
           min(update_ts) FILTER (final_status IN ('CLOSED', 'CANCELLED')) AS finished_ts
    FROM order_docs
    WHERE update_ts IS NOT NULL
    GROUP BY ALL
)
WHERE coalesce(finished_ts, (SELECT max(update_ts) FROM order_docs)) > placed_ts + INTERVAL 2 HOUR
