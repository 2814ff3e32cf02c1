-- uses: newest_orders
SELECT scope, if(scope = 'all', '', restaurant_id) AS restaurant_id, period,
       count(*) AS orders, count(DISTINCT user_id) AS users
FROM newest_orders,
     unnest(['restaurant', 'all']) AS scopes (scope),
     unnest([strftime(order_date, '%Y-%m'), 'all']) AS periods (period)
WHERE order_date IS NOT NULL AND restaurant_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
