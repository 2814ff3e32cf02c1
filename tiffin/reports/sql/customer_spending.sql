-- uses: current_lines, dm_orders
SELECT user_id, count(DISTINCT order_key) AS orders, sum(total_sum)::DECIMAL(20, 2) AS spent_sum,
       (max(max(order_ts::DATE)) OVER () - max(order_ts::DATE))::INTEGER AS recency_days
FROM current_lines
JOIN dm_orders USING (order_key)
WHERE order_status = 'CLOSED'
GROUP BY user_id
