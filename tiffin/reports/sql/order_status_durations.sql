WITH entered AS (
    SELECT *, date_trunc('second', update_ts) AS entered_ts
    FROM (SELECT DISTINCT * FROM order_docs)
    WHERE update_ts IS NOT NULL AND final_status IS NOT NULL AND restaurant.id IS NOT NULL
    QUALIFY final_status IS DISTINCT FROM
        lag(final_status) OVER (PARTITION BY object_id ORDER BY update_ts, seq)
), moves AS (
    SELECT restaurant.id AS restaurant_id, lag(final_status) OVER in_time AS from_status,
           final_status AS to_status,
           date_diff('second', lag(entered_ts) OVER in_time, entered_ts) AS seconds
    FROM entered
    WINDOW in_time AS (PARTITION BY object_id ORDER BY update_ts, seq)
)
SELECT restaurant_id, from_status, to_status, count(*) AS moves, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
