-- uses: stg_bonus_events
SELECT event_ts::DATE AS event_date, event_type, count(*) AS events, min(id) AS first_id,
       max(id) AS last_id, sum(strlen(event_value))::BIGINT AS payload_bytes
FROM stg_bonus_events
GROUP BY ALL
