-- uses: delivery_links, dm_orders, dm_deliveries
SELECT *, date_diff('second', order_ts, date_trunc('second', delivery_ts)) AS seconds
FROM delivery_links
JOIN dm_orders USING (order_key)
JOIN dm_deliveries USING (delivery_id)
