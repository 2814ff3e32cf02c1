-- uses: courier_ledger_per_order, payout_tiers
WITH this_month AS (
    SELECT courier_id, make_date(settlement_year, settlement_month, 1) AS month_start,
           payout_percent, courier_reward_sum AS reward
    FROM courier_ledger_per_order
    JOIN payout_tiers ON rate_avg >= rate_from AND rate_avg < rate_below
), month_before AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM this_month
)
SELECT month_start,
       coalesce(month_before.payout_percent, 0) AS from_percent,
       coalesce(this_month.payout_percent, 0) AS to_percent,
       count(*) AS couriers,
       sum(coalesce(this_month.reward, 0) - coalesce(month_before.reward, 0))::DECIMAL(20, 2)
           AS reward_change
FROM this_month
FULL JOIN month_before USING (courier_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM this_month)
GROUP BY ALL
