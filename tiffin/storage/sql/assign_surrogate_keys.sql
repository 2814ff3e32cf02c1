-- uses: delivery_items
SELECT delivery_id, row_number() OVER (ORDER BY load_no, delivery_id) AS id, load_no
FROM (
    SELECT delivery_id, min(if(fetched_at < '2024-01-01', 1, 2)) AS load_no
    FROM delivery_items
    WHERE delivery_id IS NOT NULL
    GROUP BY delivery_id
)
