WITH payloads AS (
    SELECT id, event_type, event_ts, body
    FROM (SELECT *, if(json_valid(event_value), event_value, NULL)::JSON AS body FROM bonus_outbox)
    WHERE json_type(body) = 'OBJECT'
), objects AS (
    SELECT *, '' AS prefix FROM payloads
    UNION ALL
    SELECT id, event_type, event_ts, unnest(json_extract(body, '$.product_payments[*]')),
           'product_payments[].'
    FROM payloads
)
SELECT event_type, prefix || name AS path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT id) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (
    SELECT *, unnest(json_keys(body)) AS name, unnest(json_type(body, '$.*')) AS kind
    FROM objects
    WHERE json_type(body) = 'OBJECT'
)
GROUP BY ALL
