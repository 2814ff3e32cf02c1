-- uses: dm_users, dm_restaurants, dm_timestamps
SELECT object_id AS order_key, final_status AS order_status, order_user.id AS user_id,
       restaurant.id AS restaurant_id, date_trunc('second', order_date) AS order_ts
FROM order_docs
WHERE update_ts > '2022-01-01' AND final_status IS NOT NULL
  AND order_user.id IN (SELECT user_id FROM dm_users)
  AND restaurant.id IN (SELECT restaurant_id FROM dm_restaurants)
  AND date_trunc('second', order_date) IN (SELECT ts FROM dm_timestamps)
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, seq DESC) = 1
