-- uses: menu_entries, dm_restaurants
SELECT restaurant_id, product_id, name AS product_name, price AS product_price,
       update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM menu_entries
WHERE update_ts > '2022-01-01' AND product_id IS NOT NULL AND name IS NOT NULL AND price >= 0
  AND restaurant_id IN (SELECT restaurant_id FROM dm_restaurants)
QUALIFY row_number() OVER (
    PARTITION BY restaurant_id, product_id ORDER BY update_ts DESC, seq DESC, item_no DESC
) = 1
