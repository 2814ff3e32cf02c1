SELECT object_id AS user_id, name AS user_name, login AS user_login
FROM user_docs
WHERE update_ts > '2022-01-01' AND name IS NOT NULL AND login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, seq DESC) = 1
