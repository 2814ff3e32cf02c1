-- uses: menu_entries, courier_items, delivery_items, payments
SELECT *
FROM (
    SELECT 'member_user', order_user_id, count(*) FROM bonus_users GROUP BY 2
    UNION ALL
    SELECT 'product_restaurant', product_id, count(DISTINCT restaurant_id) FROM menu_entries GROUP BY 2
    UNION ALL
    SELECT 'courier_listing', _id, count(*) FROM courier_items GROUP BY 2
    UNION ALL
    SELECT 'delivery_listing', delivery_id, count(*) FROM delivery_items GROUP BY 2
    UNION ALL
    SELECT 'order_delivery', order_id, count(DISTINCT delivery_id) FROM delivery_items GROUP BY 2
    UNION ALL
    SELECT 'order_payment', order_id, count(*) FROM payments GROUP BY 2
) AS counted (rule, key_value, occurrences)
WHERE key_value IS NOT NULL AND occurrences > 1
