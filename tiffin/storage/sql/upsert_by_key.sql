WITH winners AS (
    SELECT *, update_ts >= '2024-01-01' AS in_batch
    FROM user_docs
    WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, in_batch ORDER BY update_ts DESC, seq DESC) = 1
)
SELECT object_id, name, login, update_ts,
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN lag(seq) OVER versions IS NULL THEN 'inserted'
            WHEN lag(name) OVER versions IS DISTINCT FROM name
              OR lag(login) OVER versions IS DISTINCT FROM login THEN 'updated'
            ELSE 'rewritten' END AS action
FROM winners
WINDOW versions AS (PARTITION BY object_id ORDER BY in_batch)
QUALIFY lead(seq) OVER versions IS NULL
