-- uses: payment_elements
SELECT event_id, line_no, product_id,
       if('quantity' IN present, quantity, 0) AS count,
       if('price' IN present, price, 0) AS price,
       if('product_cost' IN present, product_cost, 0) AS total_sum,
       if('bonus_payment' IN present, bonus_payment, 0) AS bonus_payment,
       if('bonus_grant' IN present, bonus_grant, 0) AS bonus_grant,
       5 - len(list_intersect(
           present, ['quantity', 'price', 'product_cost', 'bonus_payment', 'bonus_grant']
       ))::INTEGER AS defaults_used
FROM (SELECT *, json_keys(line) AS present FROM payment_elements WHERE json_type(line) = 'OBJECT')
