-- uses: current_lines, dm_orders
SELECT *, redeemed > 0 AND redeemed > balance - granted + redeemed AS overdrawn
FROM (
    SELECT order_key, user_id, order_ts,
           sum(bonus_grant)::DECIMAL(20, 2) AS granted,
           sum(bonus_payment)::DECIMAL(20, 2) AS redeemed,
           (sum(sum(bonus_grant - bonus_payment)) OVER so_far)::DECIMAL(20, 2) AS balance
    FROM current_lines
    JOIN dm_orders USING (order_key)
    GROUP BY order_key, user_id, order_ts
    WINDOW so_far AS (PARTITION BY user_id ORDER BY order_ts, order_key)
)
