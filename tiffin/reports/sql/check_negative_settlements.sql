-- uses: daily_settlements, sales_star
SELECT restaurant_id, settlement_date, orders_count, restaurant_reward_sum,
       order_key AS worst_order_key, reward::DECIMAL(14, 2) AS worst_order_reward
FROM daily_settlements
JOIN (
    SELECT restaurant_id, order_ts::DATE AS settlement_date, order_key,
           sum(total_sum) * 0.75 - sum(bonus_payment) AS reward
    FROM sales_star
    GROUP BY ALL
) USING (restaurant_id, settlement_date)
WHERE restaurant_reward_sum < 0
QUALIFY row_number() OVER (PARTITION BY restaurant_id, settlement_date ORDER BY reward, order_key) = 1
