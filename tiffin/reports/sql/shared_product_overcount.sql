-- uses: dm_products, fct_product_sales
SELECT product_id, restaurants, count(order_key) AS orders,
       coalesce(sum(booked), 0)::DECIMAL(20, 2) AS booked_sum,
       coalesce(sum(paid), 0)::DECIMAL(20, 2) AS true_sum,
       coalesce(sum(booked - paid), 0)::DECIMAL(20, 2) AS overcount_sum
FROM (SELECT product_id, count(*) AS restaurants FROM dm_products GROUP BY ALL HAVING count(*) > 1)
LEFT JOIN (
    SELECT product_id, order_key, sum(total_sum) AS booked, min(total_sum) AS paid
    FROM fct_product_sales
    GROUP BY ALL
) USING (product_id)
GROUP BY ALL
