SELECT *,
       max(update_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS cursor_ts,
       row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, seq DESC) = 1 AS is_latest
FROM (SELECT DISTINCT seq, object_id, update_ts FROM order_docs WHERE update_ts IS NOT NULL)
QUALIFY update_ts <= cursor_ts
