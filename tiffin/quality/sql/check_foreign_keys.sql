-- uses: menu_entries, courier_items, delivery_items, payments, payment_elements
WITH order_versions AS (SELECT DISTINCT seq, order_user, restaurant FROM order_docs)
SELECT relation, missing_key, count(*) AS reference_count
FROM (
    SELECT 'order_user', order_user.id
    FROM order_versions ANTI JOIN user_docs ON order_user.id = object_id
    UNION ALL
    SELECT 'order_restaurant', restaurant.id
    FROM order_versions ANTI JOIN restaurant_docs ON restaurant.id = object_id
    UNION ALL
    SELECT 'member_user', order_user_id
    FROM bonus_users ANTI JOIN user_docs ON order_user_id = object_id
    UNION ALL
    SELECT 'payment_order', order_id FROM payments ANTI JOIN order_docs ON order_id = object_id
    UNION ALL
    SELECT 'payment_product', product_id
    FROM payment_elements ANTI JOIN menu_entries USING (product_id)
    UNION ALL
    SELECT 'delivery_order', order_id
    FROM delivery_items ANTI JOIN order_docs ON order_id = object_id
    UNION ALL
    SELECT 'delivery_courier', courier_id
    FROM delivery_items ANTI JOIN courier_items ON courier_id = _id
) AS unmatched (relation, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
