-- uses: order_pay
SELECT order_key, courier_id, year(month_start)::INTEGER AS settlement_year,
       month(month_start)::INTEGER AS settlement_month, total::DECIMAL(14, 2) AS order_sum,
       payout_percent, pay::DECIMAL(14, 2) AS courier_pay,
       total * payout_percent * 0.01 < minimum AS minimum_applied
FROM order_pay
