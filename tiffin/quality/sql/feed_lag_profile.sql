-- uses: dm_deliveries, delivery_items
SELECT month_start, count(*) AS deliveries,
       count(*) FILTER (seconds <= 3600) AS within_hour,
       count(*) FILTER (seconds <= 86400) AS within_day,
       count(*) FILTER (first_seen >= month_start + INTERVAL '1 month 9 days') AS after_pay_day,
       max(seconds) AS max_lag_seconds
FROM (
    SELECT date_trunc('month', delivery_ts)::DATE AS month_start, first_seen,
           date_diff('second', date_trunc('second', delivery_ts), first_seen) AS seconds
    FROM dm_deliveries
    JOIN (SELECT delivery_id, min(fetched_at) AS first_seen FROM delivery_items GROUP BY ALL)
        USING (delivery_id)
    WHERE first_seen IS NOT NULL
)
GROUP BY ALL
