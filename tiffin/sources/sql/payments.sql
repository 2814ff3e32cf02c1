SELECT id AS event_id, event_ts,
    if(json_type(body, 'order_id') IN ('OBJECT', 'ARRAY'), NULL, body ->> 'order_id') AS order_id,
    json_extract(body, '$.product_payments[*]') AS lines
FROM (SELECT *, if(json_valid(event_value), event_value, NULL) AS body FROM bonus_outbox)
WHERE event_type = 'bonus_transaction'
