-- uses: winning_delivery_items, payout_tiers
SELECT courier_id, month_start, deliveries, rate_sum / deliveries AS rate_avg, tips_sum,
       payout_percent
FROM (
    SELECT courier_id, date_trunc('month', delivery_ts)::DATE AS month_start, count(*) AS deliveries,
           sum(rate)::BIGINT AS rate_sum, sum(tip_sum)::DECIMAL(20, 2) AS tips_sum
    FROM winning_delivery_items
    WHERE courier_id IS NOT NULL
    GROUP BY ALL
)
JOIN payout_tiers ON rate_sum >= deliveries * rate_from AND rate_sum < deliveries * rate_below
