SELECT * FROM bonus_users WHERE order_user_id IS NOT NULL
