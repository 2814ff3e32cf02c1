-- uses: order_pay, dm_couriers
SELECT courier_id, courier_name,
       year(month_start)::INTEGER AS settlement_year,
       month(month_start)::INTEGER AS settlement_month,
       count(*) AS orders_count,
       sum(total)::DECIMAL(14, 2) AS orders_total_sum,
       avg(rate) AS rate_avg,
       (sum(total) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       sum(pay)::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       (sum(pay) + sum(tip_sum) * 0.95)::DECIMAL(14, 2) AS courier_reward_sum
FROM order_pay
JOIN dm_couriers USING (courier_id)
GROUP BY ALL
