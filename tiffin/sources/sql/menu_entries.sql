SELECT seq, restaurant_id, update_ts, item_no,
       entry._id AS product_id, entry.name AS name, entry.price AS price
FROM (
    SELECT seq, object_id AS restaurant_id, update_ts,
           unnest(range(len(menu)))::INTEGER AS item_no, unnest(menu) AS entry
    FROM (SELECT DISTINCT ON (seq) * FROM restaurant_docs)
)
