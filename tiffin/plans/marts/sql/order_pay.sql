-- uses: sales_star, payout_tiers
SELECT *, greatest(total * payout_percent * 0.01, minimum) AS pay
FROM (
    SELECT *, (sum(rate) OVER courier_month)::BIGINT AS rate_sum,
           count(*) OVER courier_month AS ratings
    FROM (
        SELECT order_key, courier_id, restaurant_id, month_start, rate, tip_sum,
               sum(total_sum) AS total
        FROM sales_star
        GROUP BY ALL
    )
    WINDOW courier_month AS (PARTITION BY courier_id, month_start)
)
JOIN payout_tiers ON rate_sum >= ratings * rate_from AND rate_sum < ratings * rate_below
