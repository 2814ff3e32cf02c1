-- uses: sales_star, dm_couriers, payout_tiers
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count,
       total::DECIMAL(14, 2) AS orders_total_sum,
       rate_sum / lines AS rate_avg,
       (total * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       greatest(total * payout_percent * 0.01, minimum)::DECIMAL(14, 2) AS courier_order_sum,
       tips::DECIMAL(14, 2) AS courier_tips_sum,
       (greatest(total * payout_percent * 0.01, minimum) + tips * 0.95)::DECIMAL(14, 2)
           AS courier_reward_sum
FROM (
    SELECT courier_id, year(order_ts)::INTEGER AS settlement_year,
           month(order_ts)::INTEGER AS settlement_month, count(DISTINCT order_key) AS orders_count,
           sum(total_sum) AS total, sum(tip_sum) AS tips, sum(rate)::BIGINT AS rate_sum,
           count(*) AS lines
    FROM sales_star
    GROUP BY ALL
)
JOIN dm_couriers USING (courier_id)
JOIN payout_tiers ON rate_sum >= lines * rate_from AND rate_sum < lines * rate_below
