-- uses: winning_delivery_items
SELECT delivery_id, delivery_ts, rate, sum, tip_sum, address FROM winning_delivery_items
