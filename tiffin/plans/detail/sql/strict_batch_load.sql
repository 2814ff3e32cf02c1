-- uses: checked_delivery_items
SELECT *, CASE WHEN sum(bad_items) OVER (ORDER BY batch_start) > bad_items THEN 'blocked'
               WHEN bad_items > 0 THEN 'failed'
               ELSE 'committed' END AS state
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS batch_start,
           count(DISTINCT page_id) AS pages, count(*) AS items,
           count(*) FILTER (NOT is_valid) AS bad_items
    FROM checked_delivery_items
    WHERE fetched_at IS NOT NULL
    GROUP BY ALL
)
