-- uses: sales_star
SELECT scope, if(scope = 'all', '', restaurant_id) AS restaurant_id, period,
       count(DISTINCT order_key) AS orders, count(DISTINCT user_id) AS users,
       sum(total_sum)::DECIMAL(20, 2) AS total_sum,
       sum(bonus_payment)::DECIMAL(20, 2) AS bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(20, 2) AS bonus_grant_sum
FROM sales_star,
     unnest(['restaurant', 'all']) AS scopes (scope),
     unnest([strftime(order_ts, '%Y-%m'), strftime(order_ts, '%Y'), 'all']) AS periods (period)
GROUP BY ALL
