-- uses: courier_ledger, settlement_report
SELECT 'courier_ledger' AS mart, courier_id AS payee_id, courier_name AS payee_name,
       make_date(settlement_year, settlement_month, 1) AS period_start,
       orders_count, orders_total_sum, order_processing_fee, courier_reward_sum AS reward_sum
FROM courier_ledger
UNION ALL
SELECT 'settlement_report', restaurant_id, restaurant_name, settlement_date,
       orders_count, orders_total_sum, order_processing_fee, restaurant_reward_sum
FROM settlement_report
WHERE restaurant_reward_sum >= 0
