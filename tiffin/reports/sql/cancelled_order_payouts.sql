-- uses: sales_star
SELECT restaurant_id, month_start, order_status, count(*) AS orders,
       sum(total)::DECIMAL(20, 2) AS total_sum,
       (sum(total) * 0.75 - sum(bonuses))::DECIMAL(20, 2) AS restaurant_reward,
       sum(tip_sum)::DECIMAL(20, 2) AS tips_sum
FROM (
    SELECT order_key, restaurant_id, month_start, order_status, tip_sum,
           sum(total_sum) AS total, sum(bonus_payment) AS bonuses
    FROM sales_star
    WHERE order_status != 'CLOSED'
    GROUP BY ALL
)
GROUP BY ALL
