-- uses: feed_items, value_forms
SELECT page_id, item_no, fetched_at, item,
    if(json_type(item, 'order_id') IN ('OBJECT', 'ARRAY'), NULL, item ->> 'order_id') AS order_id,
    if(json_type(item, 'delivery_id') IN ('OBJECT', 'ARRAY'), NULL, item ->> 'delivery_id') AS delivery_id,
    if(json_type(item, 'courier_id') IN ('OBJECT', 'ARRAY'), NULL, item ->> 'courier_id') AS courier_id,
    if(json_type(item, 'address') IN ('OBJECT', 'ARRAY'), NULL, item ->> 'address') AS address,
    try_cast(regexp_extract(item ->> 'delivery_ts', time_form) AS TIMESTAMP) AS delivery_ts,
    try_cast(regexp_extract(item ->> 'rate', integer_form) AS INTEGER) AS rate,
    try_cast(regexp_extract(item ->> 'sum', number_form) AS DECIMAL(14, 2)) AS sum,
    try_cast(regexp_extract(item ->> 'tip_sum', number_form) AS DECIMAL(14, 2)) AS tip_sum
FROM feed_items, value_forms
WHERE feed = 'delivery_pages'
