-- uses: payments, value_forms
SELECT event_id, event_ts, order_id, line_no, line,
    if(json_type(line, 'product_id') IN ('OBJECT', 'ARRAY'), NULL, line ->> 'product_id') AS product_id,
    try_cast(regexp_extract(line ->> 'quantity', integer_form) AS INTEGER) AS quantity,
    try_cast(regexp_extract(line ->> 'price', number_form) AS DECIMAL(14, 2)) AS price,
    try_cast(regexp_extract(line ->> 'product_cost', number_form) AS DECIMAL(14, 2)) AS product_cost,
    try_cast(regexp_extract(line ->> 'bonus_payment', number_form) AS DECIMAL(14, 2)) AS bonus_payment,
    try_cast(regexp_extract(line ->> 'bonus_grant', number_form) AS DECIMAL(14, 2)) AS bonus_grant
FROM (
    SELECT event_id, event_ts, order_id,
           unnest(range(len(lines)))::INTEGER AS line_no, unnest(lines) AS line
    FROM payments
), value_forms
