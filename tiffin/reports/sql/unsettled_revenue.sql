-- uses: payment_lines, dm_orders, dm_products, delivery_links
SELECT month_start, outcome, count(*) AS lines, count(DISTINCT order_key) AS orders,
       sum(total_sum)::DECIMAL(20, 2) AS total_sum
FROM (
    SELECT order_key, total_sum, date_trunc('month', event_ts)::DATE AS month_start,
           CASE WHEN row_number() OVER newest_first > 1 THEN 'overwritten'
                WHEN order_key NOT IN (SELECT order_key FROM dm_orders) THEN 'no_order'
                WHEN product_id NOT IN (SELECT product_id FROM dm_products) THEN 'no_product'
                WHEN order_key NOT IN (SELECT order_key FROM delivery_links) THEN 'no_delivery'
                ELSE 'settled' END AS outcome
    FROM payment_lines
    JOIN bonus_outbox ON id = event_id
    WINDOW newest_first AS (PARTITION BY order_key, product_id ORDER BY event_id DESC, line_no DESC)
)
GROUP BY ALL
