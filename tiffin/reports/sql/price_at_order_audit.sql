-- uses: current_lines, dm_orders, product_price_history
SELECT order_key, line.product_id, dm_orders.restaurant_id,
       line.price AS paid_price, menu.price AS menu_price,
       ((line.price - menu.price)::DECIMAL(28, 2) * count)::DECIMAL(20, 2) AS overcharge,
       CASE WHEN menu.price IS NULL THEN 'not_on_menu'
            WHEN line.price > menu.price THEN 'above_menu'
            ELSE 'below_menu' END AS finding
FROM current_lines AS line
JOIN dm_orders USING (order_key)
LEFT JOIN product_price_history AS menu
    ON menu.restaurant_id = dm_orders.restaurant_id AND menu.product_id = line.product_id
    AND active_from <= order_ts AND order_ts < active_to
WHERE line.price IS DISTINCT FROM menu.price
