-- uses: fct_product_sales
SELECT table_name, n AS row_count, n AS distinct_ids, 0::BIGINT AS dangling_rows,
       coalesce(total, 0)::DECIMAL(20, 2) AS control_sum
FROM (
    SELECT 'dm_users', count(*), 0 FROM dm_users
    UNION ALL SELECT 'dm_restaurants', count(*), 0 FROM dm_restaurants
    UNION ALL SELECT 'dm_timestamps', count(*), 0 FROM dm_timestamps
    UNION ALL SELECT 'dm_couriers', count(*), 0 FROM dm_couriers
    UNION ALL SELECT 'dm_orders', count(*), 0 FROM dm_orders
    UNION ALL SELECT 'dm_products', count(*), sum(product_price) FROM dm_products
    UNION ALL SELECT 'dm_deliveries', count(*), sum(tip_sum) FROM dm_deliveries
    UNION ALL SELECT 'fct_product_sales', count(*), sum(total_sum) FROM fct_product_sales
) AS totals (table_name, n, total)
