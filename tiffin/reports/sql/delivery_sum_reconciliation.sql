-- uses: current_lines, winning_delivery_items
SELECT order_key, paid_sum, delivery_id, delivery_sum,
       (coalesce(paid_sum, 0) - coalesce(delivery_sum, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN delivery_sum IS NULL THEN 'no_delivery'
            WHEN paid_sum IS NULL THEN 'no_payment'
            ELSE 'amount_differs' END AS finding
FROM (SELECT order_key, sum(total_sum)::DECIMAL(20, 2) AS paid_sum FROM current_lines GROUP BY ALL)
FULL JOIN (
    SELECT order_id AS order_key, delivery_id, sum::DECIMAL(20, 2) AS delivery_sum
    FROM winning_delivery_items
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY page_id DESC, item_no DESC) = 1
) USING (order_key)
WHERE paid_sum IS DISTINCT FROM delivery_sum
