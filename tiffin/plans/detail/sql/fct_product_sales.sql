-- uses: current_lines, dm_products, delivery_links
SELECT order_key, product_id, restaurant_id AS product_restaurant_id, count, price, total_sum,
       bonus_payment, bonus_grant, delivery_id, courier_id
FROM current_lines
JOIN dm_products USING (product_id)
JOIN delivery_links USING (order_key)
