-- uses: courier_ledger, courier_ledger_per_order
SELECT courier_id, settlement_year, settlement_month,
       a.courier_reward_sum AS coded_reward,
       b.courier_reward_sum AS documented_reward,
       (a.courier_reward_sum - b.courier_reward_sum)::DECIMAL(14, 2) AS reward_gap,
       (a.courier_order_sum - b.courier_order_sum)::DECIMAL(14, 2) AS order_pay_gap,
       (a.courier_tips_sum - b.courier_tips_sum)::DECIMAL(14, 2) AS tips_gap,
       [a.rate_avg < 4, a.rate_avg < 4.5, a.rate_avg < 4.9]
           != [b.rate_avg < 4, b.rate_avg < 4.5, b.rate_avg < 4.9] AS tier_differs
FROM courier_ledger AS a
JOIN courier_ledger_per_order AS b USING (courier_id, settlement_year, settlement_month)
