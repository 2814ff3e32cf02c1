-- uses: menu_entries, delivery_items, payment_elements
SELECT DISTINCT source_table, source_id, item_no, field, found::DECIMAL(14, 2) AS found
FROM (
    SELECT 'order_docs', seq, -1, 'order_date', year(order_date) FROM order_docs
    UNION ALL
    SELECT 'restaurant_docs', seq, item_no, 'menu.price', price FROM menu_entries
    UNION ALL
    SELECT 'delivery_pages', page_id, item_no,
           unnest(['rate', 'sum', 'tip_sum']), unnest([rate, sum, tip_sum])
    FROM delivery_items
    UNION ALL
    SELECT 'bonus_outbox', event_id, line_no,
           unnest(['quantity', 'price', 'product_cost', 'bonus_payment', 'bonus_grant']),
           unnest([quantity, price, product_cost, bonus_payment, bonus_grant])
    FROM payment_elements
) AS checked (source_table, source_id, item_no, field, found)
WHERE CASE field WHEN 'order_date' THEN found NOT BETWEEN 2022 AND 2499
                 WHEN 'rate' THEN found NOT BETWEEN 1 AND 5
                 ELSE found < 0 END
