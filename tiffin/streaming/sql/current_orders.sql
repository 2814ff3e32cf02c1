-- uses: newest_orders
SELECT * FROM newest_orders WHERE update_ts > '2022-01-01'
