-- uses: sales_star, dm_couriers
SELECT order_key, courier_id, year(order_ts)::INTEGER AS settlement_year,
       month(order_ts)::INTEGER AS settlement_month, courier_name, count(*) AS lines,
       sum(total_sum)::DECIMAL(14, 2) AS total_sum, rate, tip_sum
FROM sales_star
JOIN dm_couriers USING (courier_id)
GROUP BY ALL
