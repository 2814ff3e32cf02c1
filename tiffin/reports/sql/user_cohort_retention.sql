-- uses: newest_orders
WITH closed AS (
    SELECT user_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM newest_orders
    WHERE final_status = 'CLOSED' AND user_id IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2499
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       cohort_users, count(DISTINCT user_id) AS active_users, count(*) AS orders,
       count(DISTINCT user_id) / cohort_users AS retention
FROM closed
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM closed GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
