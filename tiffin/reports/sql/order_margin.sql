-- uses: order_pay
SELECT restaurant_id, month_start, count(*) AS orders, count(*) FILTER (margin < 0) AS loss_orders,
       sum(total * 0.25)::DECIMAL(20, 2) AS fee_sum,
       sum(pay)::DECIMAL(20, 2) AS courier_pay_sum,
       sum(margin)::DECIMAL(20, 2) AS margin_sum
FROM (SELECT *, total * 0.25 + tip_sum * 0.05 - pay AS margin FROM order_pay)
GROUP BY ALL
