SELECT seq, object_id, update_ts, n // 10000 + 1 AS batch_no,
       (n % 10000 + 1)::INTEGER AS batch_position,
       n = max(n) OVER (PARTITION BY n // 10000) AS ends_batch
FROM (
    SELECT *, row_number() OVER (ORDER BY update_ts, object_id, seq) - 1 AS n
    FROM (SELECT DISTINCT seq, object_id, update_ts FROM order_docs WHERE update_ts > '2022-01-01')
)
