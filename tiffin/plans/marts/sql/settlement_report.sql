-- uses: daily_settlements
SELECT * FROM daily_settlements WHERE settlement_date BETWEEN '2024-02-29' AND '2024-03-31'
