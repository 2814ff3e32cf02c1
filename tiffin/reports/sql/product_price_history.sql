-- uses: menu_entries
WITH menus AS (
    SELECT max(seq) AS seq, row_number() OVER in_time AS menu_no,
           lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER in_time AS replaced_ts
    FROM restaurant_docs
    WHERE update_ts IS NOT NULL AND menu IS NOT NULL
    GROUP BY object_id, update_ts
    WINDOW in_time AS (PARTITION BY object_id ORDER BY update_ts)
), listed AS (
    SELECT *
    FROM menus JOIN menu_entries USING (seq)
    WHERE product_id IS NOT NULL AND price >= 0
    QUALIFY row_number() OVER (PARTITION BY seq, product_id ORDER BY item_no DESC) = 1
)
SELECT restaurant_id, product_id, min(update_ts) AS active_from,
       arg_max(replaced_ts, menu_no) AS active_to, price
FROM (
    SELECT *, menu_no - row_number() OVER (
        PARTITION BY restaurant_id, product_id, price ORDER BY menu_no
    ) AS run
    FROM listed
)
GROUP BY restaurant_id, product_id, price, run
