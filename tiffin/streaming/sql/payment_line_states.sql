-- uses: current_lines, dm_orders, dm_products, delivery_links
SELECT order_key, product_id, event_id, total_sum,
       CASE WHEN order_key NOT IN (SELECT order_key FROM dm_orders) THEN 'waiting_order'
            WHEN product_id NOT IN (SELECT product_id FROM dm_products) THEN 'waiting_product'
            WHEN order_key NOT IN (SELECT order_key FROM delivery_links) THEN 'waiting_delivery'
            ELSE 'loaded' END AS state
FROM current_lines
