SELECT *
FROM (VALUES (0, 4, 5, 100), (4, 4.5, 7, 150), (4.5, 4.9, 8, 175), (4.9, 6, 10, 200))
    AS tiers (rate_from, rate_below, payout_percent, minimum)
