-- uses: fct_product_sales, dm_orders, dm_deliveries
SELECT *, date_trunc('month', order_ts)::DATE AS month_start
FROM fct_product_sales
JOIN dm_orders USING (order_key)
JOIN dm_deliveries USING (delivery_id)
