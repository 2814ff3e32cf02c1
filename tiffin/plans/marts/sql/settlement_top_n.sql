-- uses: settlement_report
SELECT row_number() OVER (ORDER BY restaurant_id, settlement_date) AS row_no,
       restaurant_id, settlement_date, orders_count, restaurant_reward_sum,
       greatest(count(*) OVER () - 10000, 0) AS rows_cut
FROM settlement_report
QUALIFY row_no <= 10000
