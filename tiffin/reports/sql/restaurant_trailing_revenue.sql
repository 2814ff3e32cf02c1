-- uses: daily_settlements
SELECT calendar.restaurant_id, as_of,
       coalesce(sum(orders_total_sum) FILTER (settlement_date = as_of), 0)::DECIMAL(20, 2) AS day_sum,
       coalesce(sum(orders_total_sum), 0)::DECIMAL(20, 2) AS trailing_sum,
       coalesce(sum(orders_count), 0)::BIGINT AS trailing_orders
FROM (
    SELECT restaurant_id,
           unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))::DATE
               AS as_of
    FROM daily_settlements
    GROUP BY restaurant_id
) AS calendar
LEFT JOIN daily_settlements AS sold
    ON sold.restaurant_id = calendar.restaurant_id
    AND settlement_date BETWEEN as_of - INTERVAL 1 MONTH AND as_of
GROUP BY ALL
