-- uses: feed_items
SELECT page_id, item_no, item,
       if(json_type(item, '_id') IN ('OBJECT', 'ARRAY'), NULL, item ->> '_id') AS _id,
       if(json_type(item, 'name') IN ('OBJECT', 'ARRAY'), NULL, item ->> 'name') AS name
FROM feed_items
WHERE feed = 'courier_pages'
