SELECT id, n // 10000 + 1 AS batch_no, (n % 10000 + 1)::INTEGER AS batch_position,
       (count(*) OVER batch)::INTEGER AS batch_rows,
       min(previous_id) OVER batch AS cursor_before,
       max(id) OVER batch AS last_loaded_id
FROM (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS n,
           lag(id, 1, -1) OVER (ORDER BY id) AS previous_id
    FROM bonus_outbox
)
WINDOW batch AS (PARTITION BY n // 10000)
