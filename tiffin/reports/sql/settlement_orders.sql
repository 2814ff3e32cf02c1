-- uses: sales_star, dm_restaurants
SELECT order_key, restaurant_id, order_ts::DATE AS settlement_date, restaurant_name, order_status,
       sum(total_sum)::DECIMAL(14, 2) AS total_sum,
       sum(bonus_payment)::DECIMAL(14, 2) AS bonus_payment,
       sum(bonus_grant)::DECIMAL(14, 2) AS bonus_grant,
       (sum(total_sum) * 0.25)::DECIMAL(14, 2) AS processing_fee,
       (sum(total_sum) * 0.75 - sum(bonus_payment))::DECIMAL(14, 2) AS reward
FROM sales_star
JOIN dm_restaurants USING (restaurant_id)
WHERE order_ts::DATE BETWEEN '2024-02-29' AND '2024-03-31'
GROUP BY ALL
