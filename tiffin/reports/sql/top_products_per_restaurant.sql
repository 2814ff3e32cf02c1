-- uses: sales_star, dm_products
SELECT restaurant_id, month_start,
       (row_number() OVER (restaurant_month ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, product_name, units, revenue,
       revenue / nullif(sum(revenue) OVER restaurant_month, 0) AS revenue_share
FROM (
    SELECT restaurant_id, month_start, product_id, sum(count)::BIGINT AS units,
           sum(total_sum)::DECIMAL(20, 2) AS revenue
    FROM sales_star
    WHERE order_status = 'CLOSED' AND restaurant_id = product_restaurant_id
    GROUP BY ALL
)
JOIN dm_products USING (restaurant_id, product_id)
WINDOW restaurant_month AS (PARTITION BY restaurant_id, month_start)
QUALIFY place <= 5
