-- uses: delivery_items, dm_orders, dm_deliveries, dm_couriers
SELECT order_id AS order_key, delivery_id, courier_id
FROM delivery_items
WHERE order_id IN (SELECT order_key FROM dm_orders)
  AND delivery_id IN (SELECT delivery_id FROM dm_deliveries)
  AND courier_id IN (SELECT courier_id FROM dm_couriers)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY page_id DESC, item_no DESC) = 1
