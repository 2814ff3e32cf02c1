"""Column expressions for JSON values, timezone-naive timestamps, money and the payout tariff."""
