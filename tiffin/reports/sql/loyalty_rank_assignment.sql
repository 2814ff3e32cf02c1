-- uses: customer_spending
SELECT member_id, user_id, spent_sum, id AS rank_id, name AS rank_name, bonus_percent,
       (SELECT min(higher.min_payment_threshold) FROM bonus_ranks AS higher
        WHERE higher.min_payment_threshold > spent_sum) AS next_threshold
FROM (
    SELECT id AS member_id, order_user_id AS user_id, coalesce(spent_sum, 0) AS spent_sum
    FROM bonus_users
    LEFT JOIN customer_spending ON customer_spending.user_id = order_user_id
)
LEFT JOIN bonus_ranks ON min_payment_threshold <= spent_sum
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY min_payment_threshold DESC, id DESC) = 1
