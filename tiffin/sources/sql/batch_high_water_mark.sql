-- uses: scan_id_cursor, scan_ts_cursor, page_batch_limit
SELECT 'bonus_outbox' AS source_table, batch_no, count(*) AS batch_rows,
       max(id) AS last_loaded_id, NULL::TIMESTAMP AS last_loaded_ts,
       NULL::VARCHAR AS last_object_id, NULL::BIGINT AS last_loaded_offset
FROM scan_id_cursor
GROUP BY batch_no
UNION ALL
SELECT 'order_docs', batch_no, count(*), max(seq) FILTER (ends_batch), max(update_ts),
       max(object_id) FILTER (ends_batch), NULL
FROM scan_ts_cursor
GROUP BY batch_no
UNION ALL
SELECT 'delivery_pages', batch_no, count(*), max(page_id), NULL, NULL,
       max(items_before + item_count)
FROM page_batch_limit
GROUP BY batch_no
