-- uses: winning_delivery_items
WITH marked AS (
    SELECT *, (delivery_ts <= lag(delivery_ts) OVER in_time + INTERVAL 2 HOUR) IS NOT TRUE AS starts
    FROM winning_delivery_items
    WHERE courier_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY courier_id ORDER BY delivery_ts)
)
SELECT courier_id, shift_no, min(delivery_ts) AS first_ts, max(delivery_ts) AS last_ts,
       count(*) AS deliveries, sum(tip_sum)::DECIMAL(20, 2) AS tips_sum, avg(rate) AS rate_avg
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift_no
    FROM marked
)
GROUP BY ALL
