-- uses: payment_lines
SELECT date_trunc('month', event_ts)::DATE AS month_start, product_id, count(*) AS lines_estimate,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_lines
FROM payment_lines
JOIN bonus_outbox ON id = event_id
GROUP BY month_start, product_id
QUALIFY lines_estimate * 1000 >= month_lines
