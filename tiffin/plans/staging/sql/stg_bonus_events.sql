SELECT * FROM bonus_outbox WHERE event_value IS NOT NULL
