SELECT object_id AS order_key, final_status, order_date, restaurant.id AS restaurant_id,
       order_user.id AS user_id, update_ts, seq
FROM order_docs
WHERE update_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, seq DESC) = 1
