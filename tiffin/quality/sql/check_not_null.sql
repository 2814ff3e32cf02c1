-- uses: menu_entries, feed_items, payment_elements
SELECT DISTINCT source_table, source_id, item_no, field
FROM (
    SELECT 'user_docs', seq, -1, unnest(['name', 'login', 'update_ts']),
           unnest([name IS NULL, login IS NULL, update_ts IS NULL])
    FROM user_docs
    UNION ALL
    SELECT 'restaurant_docs', seq, -1, unnest(['name', 'update_ts']),
           unnest([name IS NULL, update_ts IS NULL])
    FROM restaurant_docs
    UNION ALL
    SELECT 'restaurant_docs', seq, item_no, unnest(['menu._id', 'menu.name', 'menu.price']),
           unnest([product_id IS NULL, name IS NULL, price IS NULL])
    FROM menu_entries
    UNION ALL
    SELECT 'order_docs', seq, -1,
           unnest(['order_date', 'final_status', 'restaurant.id', 'order_user.id', 'update_ts']),
           unnest([order_date IS NULL, final_status IS NULL, restaurant.id IS NULL,
                   order_user.id IS NULL, update_ts IS NULL])
    FROM order_docs
    UNION ALL
    SELECT feed, page_id, item_no, field, (item ->> field) IS NULL
    FROM feed_items, unnest(['_id', 'name']) AS required (field)
    WHERE feed = 'courier_pages'
    UNION ALL
    SELECT feed, page_id, item_no, field, (item ->> field) IS NULL
    FROM feed_items, unnest([
        'order_id', 'delivery_id', 'courier_id', 'address', 'delivery_ts', 'rate', 'sum', 'tip_sum'
    ]) AS required (field)
    WHERE feed = 'delivery_pages'
    UNION ALL
    SELECT 'bonus_outbox', event_id, line_no, field, (line ->> field) IS NULL
    FROM payment_elements, unnest([
        'product_id', 'quantity', 'price', 'product_cost', 'bonus_payment', 'bonus_grant'
    ]) AS required (field)
) AS checked (source_table, source_id, item_no, field, is_missing)
WHERE is_missing
