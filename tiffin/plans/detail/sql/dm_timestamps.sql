SELECT ts, year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day,
       ts::DATE AS date, strftime(ts, '%H:%M:%S') AS time
FROM (
    SELECT DISTINCT date_trunc('second', order_date) AS ts
    FROM order_docs
    WHERE update_ts > '2022-01-01' AND final_status IN ('CLOSED', 'CANCELLED')
      AND year(order_date) BETWEEN 2022 AND 2499
)
