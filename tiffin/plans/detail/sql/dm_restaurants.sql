SELECT object_id AS restaurant_id, name AS restaurant_name,
       date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM restaurant_docs
WHERE update_ts > '2022-01-01' AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, seq DESC) = 1
