-- uses: responses
SELECT *, items_before // 10000 + 1 AS batch_no,
       (sum(item_count) OVER batch)::BIGINT AS batch_items,
       max(page_id) OVER batch AS last_loaded_id
FROM (
    SELECT id AS page_id, len(items)::INTEGER AS item_count,
           (sum(len(items)) OVER (ORDER BY id) - len(items))::BIGINT AS items_before
    FROM responses
    WHERE feed = 'delivery_pages' AND len(items) > 0
)
WINDOW batch AS (PARTITION BY items_before // 10000)
